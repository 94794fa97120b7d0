"""Compare the main detector's ``anomaly_label`` with a ``baseline_label``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged
from lonepine.functions.values import percentage
from lonepine.operators.skew import row_weight


def attach_labels(
    df: DataFrame, labels_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join labels on ``keys``, which must be unique in ``labels_df``."""
    return df.join(labels_df, list(keys), "left")


def mark_agreement(df: DataFrame) -> DataFrame:
    """Add ``agrees``, true when the labels match, and drop rows where either label is null."""
    agrees = F.col("anomaly_label") == F.col("baseline_label")
    return df.withColumn("agrees", agrees).filter(agrees.isNotNull())


def count_where(condition: Column, weight_col: str | None = None) -> Column:
    """Return an aggregate expression counting rows that match ``condition``, optionally weighted."""
    return F.coalesce(F.sum(F.when(condition, row_weight(weight_col))), F.lit(0))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    return F.sum(F.col(value_col) * F.col(weight_col)) / F.sum(weight_col)


def agreement(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str | None = None,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute label agreement statistics and any ``extra_aggs`` for each group.

    ``matching`` and ``differing`` sum to ``n``; rows with a null label count as differing.
    ``flagged``, ``baseline_flagged`` and ``both_flagged`` are anomaly counts.
    """
    main = is_flagged("anomaly_label")
    baseline = is_flagged("baseline_label")
    total = count_where(F.lit(True), weight_col)
    matching = count_where(main == baseline, weight_col)
    return df.groupBy(*keys).agg(
        total.alias("n"),
        matching.alias("matching"),
        (total - matching).alias("differing"),
        percentage(matching, total).alias("matching_pct"),
        percentage(total - matching, total).alias("differing_pct"),
        count_where(main, weight_col).alias("flagged"),
        count_where(baseline, weight_col).alias("baseline_flagged"),
        count_where(main & baseline, weight_col).alias("both_flagged"),
        *extra_aggs,
    )


def confusion_matrix(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute each group's confusion matrix, precision and recall, ignoring null labels."""
    counts_df = agreement(
        df.dropna(subset=["anomaly_label", "baseline_label"]), keys, weight_col
    )
    true_positives = F.col("both_flagged")
    return counts_df.select(
        *keys,
        true_positives,
        (F.col("flagged") - true_positives).alias("main_only"),
        (F.col("baseline_flagged") - true_positives).alias("baseline_only"),
        (F.col("matching") - true_positives).alias("neither"),
        F.try_divide(true_positives, "flagged").alias("flag_precision"),
        F.try_divide(true_positives, "baseline_flagged").alias("flag_recall"),
    )


def anomalies_by_detector(df: DataFrame) -> DataFrame:
    """Explode each anomaly into one row per ``detector`` that flagged it: 'main' or 'baseline'."""
    detectors = F.array(
        F.when(is_flagged("anomaly_label"), "main"),
        F.when(is_flagged("baseline_label"), "baseline"),
    )
    exploded_df = df.withColumn("detector", F.explode(detectors))
    return exploded_df.filter(F.col("detector").isNotNull())
