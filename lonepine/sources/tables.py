"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lonepine.sources.files import SharedPath

SYMBOL = ("symbol",)
PRICES = ("open", "close", "high", "low")
BAR_VALUES = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")

# Optional partition column for market tables. It holds the UTC date of ``ts``.
DATE_PARTITION_COLUMN = "utc_date"

BAR_VALUE_FIELDS = (
    "open double, high double, low double, close double, "
    "volume bigint, dividends double, stock_splits double"
)

SCHEMAS = {
    "daily_bars": f"bar_id bigint, symbol string, ts timestamp, {BAR_VALUE_FIELDS}",
    "bar_updates": (
        f"update_id bigint, symbol string, fetched_at timestamp, ts timestamp, {BAR_VALUE_FIELDS}"
    ),
    "history_files": "file_id bigint, symbol string, fetched_at timestamp, body string",
    "trade_ticks": (
        "tick_id bigint, symbol string, ts timestamp, reported_at timestamp, "
        "price double, quantity bigint"
    ),
    "poll_bars": (
        f"poll_id bigint, symbol string, polled_at timestamp, ts timestamp, {BAR_VALUE_FIELDS}"
    ),
    "poll_log": "poll_id bigint, symbol string, polled_at timestamp, error_text string",
    "saved_trees": (
        "symbol string, forest string, tree_no int, node_no bigint, "
        "feature_no int, threshold double, node_size bigint"
    ),
    "watchlist": "watch_id bigint, symbol string, lookback string, bar_interval string",
    "bar_faults": "fault_id bigint, bar_id bigint, kind string",
    "tick_faults": "fault_id bigint, tick_id bigint, kind string",
}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.{file_format}"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a market table with its declared schema, or any other table with an inferred one."""
    path = table_path(data_dir, name, file_format)
    df = spark.read.load(path, file_format, SCHEMAS.get(name), **options)
    # Restore the declared column order, since Spark puts partition columns last.
    declared_columns = re.findall(r"(\w+) \w+", SCHEMAS.get(name, "")) or df.columns
    return df if declared_columns == df.columns else df.select(*declared_columns)


def read_with_date_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a market table, keeping ``DATE_PARTITION_COLUMN`` (if any) for partition pruning."""
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS[name])


def latest_partition_date(spark: SparkSession, data_dir: str, name: str) -> date | None:
    """Return the latest partition date on or before today, without opening any data files."""
    entries = SharedPath(spark, table_path(data_dir, name)).names()
    matches = (
        re.fullmatch(rf"{DATE_PARTITION_COLUMN}=(\d{{4}}-\d\d-\d\d)", entry)
        for entry in entries
    )
    partition_dates = (date.fromisoformat(match[1]) for match in matches if match)
    return max((day for day in partition_dates if day <= date.today()), default=None)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a market table as a stream that picks up new files as they arrive.

    A backlog is processed in 64 GB micro-batches unless ``options`` sets another limit.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(64 << 30))
    # The file source rejects a path to a single file but accepts a glob that matches it.
    path_glob = re.sub(r"([^/]+)$", r"{\1}", table_path(data_dir, name, file_format))
    return spark.readStream.load(path_glob, file_format, SCHEMAS[name], **options)
