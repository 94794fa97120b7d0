"""Scoring, timelines and coverage metrics for the live monitor's polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged
from lonepine.functions.times import utc_date
from lonepine.operators.bars import POLL_ORDER
from lonepine.operators.cleaning import drop_invalid_rows, is_complete
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.scoring import (
    materialize_for_scoring,
    score_repeated_values,
)
from lonepine.operators.labels import label_in_range, label_unscaled
from lonepine.operators.ordering import aggregate_runs
from lonepine.operators.skew import skew_aware_join, union_all

# A poll returns each bar once, so rows that share this key are duplicates.
POLLED_BAR_KEY = ("poll_id", "ts")
POLLED_OPEN_COLUMNS = ("poll_id", "symbol", "polled_at", "ts", "open")


def polled_opens(poll_bars: DataFrame) -> DataFrame:
    """Return the opening price of each valid polled bar, without deduplicating."""
    return drop_invalid_rows(poll_bars).select(*POLLED_OPEN_COLUMNS)


def score_batch(df: DataFrame, forests: Forests) -> DataFrame:
    """Add ``avg_path_length``, ``raw_score`` and its label. Rows are scored independently."""
    return label_unscaled(
        score_repeated_values(materialize_for_scoring(df, forests), forests)
    )


def score_batch_normalized(
    df: DataFrame, forests: Forests, ranges: DataFrame
) -> DataFrame:
    """Score a batch and label it by an ``anomaly_score`` scaled to the per-group ``ranges``.

    The ranges are joined first because the join may count its input, which would otherwise run
    the scoring twice.
    """
    return label_in_range(
        score_batch(skew_aware_join(df, ranges, forests.keys, "left"), forests)
    )


def history_timeline(history: DataFrame) -> DataFrame:
    null_poll_id = F.lit(None).cast("long").alias("poll_id")
    return history.select(
        "symbol", "ts", "open", null_poll_id, F.lit("history").alias("status")
    )


def live_timeline(scored: DataFrame) -> DataFrame:
    status = (
        F.when(is_flagged(), "anomaly")
        .when(~is_flagged(), "normal")
        .otherwise("unscored")
    )
    return scored.select("symbol", "ts", "open", "poll_id", status.alias("status"))


def build_combined_timeline(
    history: DataFrame, *scored_batches: DataFrame
) -> DataFrame:
    """Union the history and all scored polls into one timeline, distinguished by ``status``."""
    return union_all([history_timeline(history), *map(live_timeline, scored_batches)])


def poll_coverage(poll_log: DataFrame, poll_bars: DataFrame) -> DataFrame:
    """Summarize poll attempts, bars received and the longest outage per symbol and UTC date."""
    day_keys = ["symbol", "poll_date"]
    is_failure = F.col("is_failure")
    attempts = poll_log.select(
        "symbol",
        *POLL_ORDER,
        utc_date("polled_at").alias("poll_date"),
        F.col("error_text").isNotNull().alias("is_failure"),
    )
    bar_counts = (
        poll_bars.select(*POLLED_BAR_KEY, is_complete(poll_bars).alias("complete"))
        .distinct()
        .groupBy("poll_id")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(~F.col("complete")).alias("incomplete_bars"),
        )
    )
    daily_counts = (
        attempts.join(bar_counts, "poll_id", "left")
        .groupBy(*day_keys)
        .agg(
            F.count("*").alias("polls"),
            F.count_if(is_failure).alias("failed"),
            F.count_if(~is_failure & F.col("bars").isNull()).alias("empty_polls"),
            F.sum("bars").alias("bars"),
            F.sum("incomplete_bars").alias("incomplete_bars"),
        )
    )
    outages = (
        aggregate_runs(
            attempts, day_keys, POLL_ORDER, is_failure, F.count("*").alias("length")
        )
        .groupBy(*day_keys)
        .agg(F.max("length").alias("longest_failure_run"))
    )
    return daily_counts.join(outages, day_keys, "left").fillna(0)
