"""Batch jobs that process recorded trades and polls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lonepine.operators.bars import (
    BAR_KEY,
    POLL_ORDER,
    build_requested_bars,
    deduplicate_trades,
    aggregate_daily_bars,
)
from lonepine.operators.cleaning import drop_invalid_rows
from lonepine.operators.histograms import drift
from lonepine.operators.ordering import latest_rows
from lonepine.operators.polls import poll_coverage
from lonepine.plans.common import resolve_bar_requests, read_clean_bars
from lonepine.sources.tables import (
    SYMBOL,
    latest_partition_date,
    read_table,
    read_with_date_partitions,
)


def bars_period_interval(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    lookback: str | None = None,
    bar_interval: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build bars from trades for each symbol, lookback and interval on the watchlist.

    ``symbols`` replaces the watchlist; ``lookback`` and ``bar_interval`` override its settings.
    If the trades end long before today, pass their last date as ``as_of`` to scan less data. If
    they are partitioned by date, that date is inferred and only the required partitions are read.
    """
    requests = resolve_bar_requests(spark, data_dir, symbols, lookback, bar_interval)
    as_of = as_of or latest_partition_date(spark, data_dir, "trade_ticks")
    return build_requested_bars(
        read_with_date_partitions(spark, data_dir, "trade_ticks"), requests, as_of
    )


def polls_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest valid version of each polled hourly bar into daily bars."""
    polled_bars = drop_invalid_rows(read_table(spark, data_dir, "poll_bars"))
    return aggregate_daily_bars(
        latest_rows(polled_bars, BAR_KEY, POLL_ORDER), "hourly_bars"
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls that failed, were empty or returned bars, by symbol and day."""
    poll_log = read_table(spark, data_dir, "poll_log")
    return poll_coverage(poll_log, read_table(spark, data_dir, "poll_bars"))


def live_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each symbol's trade prices from its history, as a retraining signal."""
    history = read_clean_bars(spark, data_dir).withColumnRenamed("open", "price")
    live_trades = deduplicate_trades(read_table(spark, data_dir, "trade_ticks"))
    return drift(history, live_trades, SYMBOL, "price")
