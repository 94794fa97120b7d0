"""Aggregate anomaly labels into alert episodes, daily anomaly rates and alert bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lonepine.functions.scores import DEFAULT_THRESHOLD, is_flagged
from lonepine.functions.times import utc_date
from lonepine.functions.values import finite_or_null, percentage
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.scoring import score_intervals
from lonepine.operators.labels import scale_scores
from lonepine.operators.ordering import aggregate_runs


def find_alert_episodes(
    labelled_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return one row per run of consecutive flagged rows, numbered per group by ``episode_no``."""
    episodes_df = aggregate_runs(
        labelled_df,
        keys,
        order_cols,
        is_flagged(),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("bars"),
        F.min(value_col).alias(f"min_{value_col}"),
        F.max(value_col).alias(f"max_{value_col}"),
    ).withColumnRenamed("run_no", "episode_no")
    return episodes_df.withColumn("episode_no", F.col("episode_no").cast("int"))


def flagged_share_by_day(labelled_df: DataFrame) -> DataFrame:
    """Count labelled symbols per UTC date, with the number and percentage flagged at least once."""
    return (
        labelled_df.dropna(subset="anomaly_label")
        .groupBy(utc_date("ts").alias("bar_date"), "symbol")
        .agg(F.bool_or(is_flagged()).alias("flagged"))
        .groupBy("bar_date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if("flagged").alias("flagged_symbols"),
        )
        .withColumn("flagged_pct", percentage("flagged_symbols", "symbols"))
    )


def compute_alert_bands(
    forests: Forests, ranges_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the maximal intervals [``price_from``, ``price_to``) that would flag a new value.

    ``ranges_df`` holds each group's score range. Unbounded endpoints are null.
    """
    keys = forests.keys
    flagged_df = scale_scores(
        score_intervals(forests), ranges_df, keys, threshold
    ).filter(is_flagged())
    # A group has one interval per split threshold, so model size bounds each window partition.
    window = Window.partitionBy(*keys).orderBy("value_from")
    starts_band = ~F.lag("value_to").over(window).eqNullSafe(F.col("value_from"))
    return (
        flagged_df.withColumn("starts_band", starts_band)
        .withColumn("band_no", F.count_if("starts_band").over(window).cast("int"))
        .groupBy(*keys, "band_no")
        .agg(
            finite_or_null(F.min("value_from")).alias("price_from"),
            finite_or_null(F.max("value_to")).alias("price_to"),
        )
    )
