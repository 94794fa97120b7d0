"""Build OHLCV bars from trades, resample them and deduplicate bar versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lonepine.functions.symbols import canonical_symbol
from lonepine.functions.times import (
    MINUTES_PER_DAY,
    interval_start,
    utc_date,
    utc_midnight,
)
from lonepine.functions.values import is_finite
from lonepine.operators.pruning import filter_date_range, filter_by_keys, filter_since
from lonepine.operators.skew import skew_aware_join, union_all
from lonepine.sources.scratch import materialize
from lonepine.sources.tables import BAR_VALUES

BAR_KEY = ("symbol", "ts")
VERSION_ORDER = ("fetched_at", "update_id", "bar_id")
POLL_ORDER = ("polled_at", "poll_id")
TRADING_DAY_KEY = ("symbol", "day")
REQUESTED_BAR_KEY = ("symbol", "lookback", "bar_interval", "bar_start")

# Supported request options: lookback in trading days (None for all) and bar interval in minutes.
LOOKBACK_DAYS = {"1d": 1, "2d": 2, "5d": 5, "max": None}
INTERVAL_MINUTES = {"5m": 5, "15m": 15, "60m": 60, "1d": MINUTES_PER_DAY}
FINEST_MINUTES = min(INTERVAL_MINUTES.values())
DEFAULT_LOOKBACK = "1d"
DEFAULT_INTERVAL = "60m"

# Covers the longest bounded lookback for a symbol that trades daily, allowing for holidays.
RECENT_WINDOW = timedelta(days=14)


def get_watchlist_symbols(watchlist_df: DataFrame) -> DataFrame:
    """Return the distinct watchlist symbols, normalized to match the price tables."""
    return (
        watchlist_df.select(canonical_symbol("symbol").alias("symbol"))
        .dropna()
        .distinct()
    )


def create_symbols_df(spark: SparkSession, symbols: Sequence[str]) -> DataFrame:
    """Create a DataFrame of user-supplied symbols, normalized to match the price tables."""
    if isinstance(symbols, str) or not any(symbol.strip() for symbol in symbols):
        raise ValueError("symbols must be a list that names at least one symbol")
    return get_watchlist_symbols(
        spark.range(1).select(F.explode(F.lit(list(symbols))).alias("symbol"))
    )


def filter_by_symbols(df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Filter to the symbols in ``symbols_df``, using predicate pushdown for small symbol sets."""
    return filter_by_keys(df, symbols_df, "symbol")


def get_bar_requests(watchlist_df: DataFrame) -> DataFrame:
    """Return the distinct valid bar requests, with defaults applied."""
    requests_df = watchlist_df.select(
        canonical_symbol("symbol").alias("symbol"),
        F.coalesce("lookback", F.lit(DEFAULT_LOOKBACK)).alias("lookback"),
        F.coalesce("bar_interval", F.lit(DEFAULT_INTERVAL)).alias("bar_interval"),
    )
    is_valid = F.col("lookback").isin(*LOOKBACK_DAYS) & F.col("bar_interval").isin(
        *INTERVAL_MINUTES
    )
    return requests_df.filter(F.col("symbol").isNotNull() & is_valid).distinct()


def deduplicate_trades(ticks_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate finite-priced trades, keeping ``tick_id``, ``symbol``, ``columns``, ``price``."""
    valid_df = ticks_df.filter(is_finite("price"))
    return valid_df.select("tick_id", "symbol", *columns, "price").distinct()


def build_partial_bars(trades_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate trades into partial bars, retaining the first and last trade for later merges."""
    trade = F.struct("ts", "tick_id", "price")
    bar_cols = {
        "first_trade": trade,
        "last_trade": trade,
        "high": F.col("price"),
        "low": F.col("price"),
        "volume": F.coalesce("quantity", F.lit(0)),
        "trades": F.lit(1),
    }
    return merge_partial_bars(trades_df.withColumns(bar_cols), keys)


def merge_partial_bars(
    partial_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    return partial_df.groupBy(*keys).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
    )


def finalize_bars(partial_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Convert partial bars to OHLCV bars with a trade count."""
    open_price = F.col("first_trade.price")
    close_price = F.col("last_trade.price")
    return partial_df.select(
        *keys,
        open_price.alias("open"),
        "high",
        "low",
        close_price.alias("close"),
        "volume",
        "trades",
    )


def build_requested_bars(
    ticks_df: DataFrame, requests_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the bars for every request while scanning as few trades as possible.

    Each symbol is read only from the start of its longest requested lookback. Its trades are
    aggregated once at the finest interval, so additional requests for the same symbol add little
    cost. ``as_of`` is passed to :func:`get_last_trading_days`.
    """
    lookback = _map_values(LOOKBACK_DAYS, "lookback")
    bounded_df = requests_df.filter(lookback.isNotNull())
    unbounded_df = requests_df.filter(lookback.isNull())
    lookbacks_df = bounded_df.groupBy("symbol").agg(F.max(lookback).alias("days"))
    resolved_df = (
        rank_days_by_recency(get_last_trading_days(ticks_df, lookbacks_df, as_of))
        .join(bounded_df, "symbol")
        .filter(F.col("days_back") <= lookback)
        .groupBy(*requests_df.columns)
        .agg(utc_midnight(F.min("day")).alias("since"))
    )
    sorted_requests = F.sort_array(
        F.collect_list(F.struct("since", "lookback", "bar_interval"))
    )
    symbol_requests_df = (
        union_all([resolved_df, unbounded_df])
        .groupBy("symbol")
        .agg(sorted_requests.alias("requests"))
    )
    symbol_requests_df = materialize(symbol_requests_df)

    cutoffs_df = symbol_requests_df.selectExpr("symbol", "requests[0].since as since")
    trades_df = deduplicate_trades(
        filter_since(ticks_df, cutoffs_df, "symbol", "ts"), ["ts", "quantity"]
    )
    bars_df = build_partial_bars(
        trades_df, ["symbol", interval_start("ts", FINEST_MINUTES).alias("bar_start")]
    )
    partial_df = skew_aware_join(bars_df, symbol_requests_df, ["symbol"]).select(
        *bars_df.columns, F.inline("requests")
    )
    return _merge_partial_bars(partial_df.filter("since is null or bar_start >= since"))


def get_last_trading_days(
    ticks_df: DataFrame, lookbacks_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return at least the last ``days`` dates with a priced trade per symbol in ``lookbacks_df``.

    Scans from ``RECENT_WINDOW`` before ``as_of`` (default: today) first, then reads older trades
    only for symbols with too few days. ``as_of`` affects how much is scanned, not correctness.
    """

    def get_trading_days(df: DataFrame) -> DataFrame:
        valid_df = df.filter(is_finite("price"))
        return valid_df.select("symbol", utc_date("ts").alias("day")).distinct()

    symbol_ticks_df = filter_by_symbols(ticks_df, lookbacks_df)
    cutoff = (as_of or date.today()) - RECENT_WINDOW
    recent_trades_df = filter_date_range(symbol_ticks_df, "ts", first=cutoff)
    if recent_trades_df.isEmpty():
        return get_trading_days(symbol_ticks_df)
    recent_days_df = materialize(get_trading_days(recent_trades_df))
    day_counts_df = lookbacks_df.join(
        recent_days_df.groupBy("symbol").count(), "symbol", "left"
    )
    incomplete_df = day_counts_df.filter("coalesce(count, 0) < days")
    older_trades_df = filter_date_range(
        filter_by_symbols(ticks_df, incomplete_df), "ts", last=cutoff - timedelta(1)
    )
    return recent_days_df.union(get_trading_days(older_trades_df))


def rank_days_by_recency(days_df: DataFrame) -> DataFrame:
    """Rank each symbol's distinct days in ``days_back``, where 1 is the most recent."""
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("day"))
    return days_df.withColumn("days_back", F.row_number().over(recency_window))


def requests_by_day(ranked_days_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Collect the ``requests`` whose lookback covers each ranked day, omitting days with none."""
    lookback = _map_values(LOOKBACK_DAYS, "lookback")
    return (
        ranked_days_df.join(requests_df, "symbol")
        .filter(lookback.isNull() | (F.col("days_back") <= lookback))
        .groupBy(*TRADING_DAY_KEY)
        .agg(F.collect_list(F.struct("lookback", "bar_interval")).alias("requests"))
    )


def resample_for_requests(bars_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Resample finest-interval partial bars to each interval requested for their symbol and day."""
    dated_df = bars_df.withColumn("day", utc_date("bar_start"))
    partial_df = skew_aware_join(dated_df, requests_df, TRADING_DAY_KEY).select(
        *bars_df.columns, F.inline("requests")
    )
    return _merge_partial_bars(partial_df)


def aggregate_daily_bars(bars_df: DataFrame, count_col: str) -> DataFrame:
    """One bar per symbol and UTC date from intraday bars, which are counted in ``count_as``."""
    return bars_df.groupBy("symbol", utc_date("ts").alias("bar_date")).agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("dividends").alias("dividends"),
        F.max("stock_splits").alias("stock_splits"),
        F.count("*").alias(count_col),
    )


def normalize_bar_versions(df: DataFrame) -> DataFrame:
    """Align history rows (with ``bar_id``) or downloads (with ``update_id``) to a common schema."""
    lineage_types = {"bar_id": "long", "fetched_at": "timestamp", "update_id": "long"}
    missing_cols = {
        n: F.lit(None).cast(dtype)
        for n, dtype in lineage_types.items()
        if n not in df.columns
    }
    return df.withColumns(missing_cols).select(*BAR_KEY, *BAR_VALUES, *lineage_types)


def current_versions(
    versions: DataFrame, carried: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate bars, keeping the latest download or falling back to the last history row.

    ``bar_id`` is non-null if the bar was ever in the history, and each ``carried`` column is
    non-null if any version has a value. The result can be merged again with more versions.

    ``within`` lists columns that are constant across a bar's versions. Input already partitioned
    by one of them avoids another shuffle, and each task's output is sorted by those columns.
    """
    version = F.struct(*BAR_VALUES, "fetched_at", "update_id")
    latest_df = versions.groupBy(*within, *BAR_KEY).agg(
        F.max_by(version, F.struct(*VERSION_ORDER)).alias("winner"),
        *(F.max(name).alias(name) for name in ("bar_id", *carried)),
    )
    return latest_df.select(*BAR_KEY, "winner.*", "bar_id", *carried, *within)


def _merge_partial_bars(partial_df: DataFrame) -> DataFrame:
    bar_start = interval_start(
        "bar_start", _map_values(INTERVAL_MINUTES, "bar_interval")
    )
    merged_df = merge_partial_bars(
        partial_df.withColumn("bar_start", bar_start), REQUESTED_BAR_KEY
    )
    return finalize_bars(merged_df, REQUESTED_BAR_KEY)


def _map_values(mapping: Mapping[str, int | None], key_col: str) -> Column:
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*literals), F.col(key_col))
