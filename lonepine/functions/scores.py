"""Convert mean path lengths to anomaly scores and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lonepine.functions.values import as_column

ANOMALY = -1
NORMAL = 1
DEFAULT_THRESHOLD = 0.5


def raw_score(mean_path_length: Column | str = "avg_path_length") -> Column:
    """Return ``2 ** -mean_path_length``, so shorter isolation paths score higher."""
    return F.pow(2.0, -as_column(mean_path_length))


def scaled_score(raw: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``raw`` and clip it to [0, 1]. Return 0 if ``low`` equals ``high``."""
    ratio = F.try_divide(raw - low, high - low)
    clipped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
    return F.when(raw.isNotNull() & low.isNotNull(), clipped)


def label_when(is_anomaly: Column) -> Column:
    """Return -1 if the condition is true, 1 if it is false and null if it is null."""
    return NORMAL + (ANOMALY - NORMAL) * is_anomaly.cast("int")


def threshold_label(
    score: Column | str, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    return label_when(as_column(score) >= threshold)


def is_flagged(label: Column | str = "anomaly_label") -> Column:
    return as_column(label) == ANOMALY
