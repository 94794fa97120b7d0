"""Jobs that load, refresh and read the daily price history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.operators.bars import (
    BAR_KEY,
    VERSION_ORDER,
    normalize_bar_versions,
    current_versions,
    filter_by_symbols,
)
from lonepine.operators.ordering import (
    DAY_BLOCK,
    repartition_by_day_blocks,
    latest_rows,
    add_row_numbers,
)
from lonepine.operators.pruning import filter_date_range
from lonepine.plans.common import BAR_ID_COLUMNS, BAR_ORDER, resolve_symbols
from lonepine.sources.history_csv import parse_histories
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import (
    BAR_VALUE_FIELDS,
    BAR_VALUES,
    SYMBOL,
    read_table,
    read_with_date_partitions,
)
from lonepine.sources.versioned import PARTITION, PartitionSpec, VersionedTable

LOADED_BARS_SCHEMA = (
    f"file_id bigint, line_no int, symbol string, ts timestamp, {BAR_VALUE_FIELDS}"
)
QUARANTINE_SCHEMA = (
    "file_id bigint, line_no int, symbol string, reason string, line string"
)


def history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded CSV files into the ``bars`` table and return it.

    Invalid lines go to ``quarantine`` with a rejection reason. Each table skips files it has
    already ingested, so the job is safe to rerun after an interruption or when new files arrive.
    """
    output_path = output_folder(spark, output_dir, "history-load")
    bars = VersionedTable.create(
        spark,
        f"{output_path}/bars",
        LOADED_BARS_SCHEMA,
        PartitionSpec("hash", "symbol"),
    )
    quarantine = VersionedTable.create(
        spark,
        f"{output_path}/quarantine",
        QUARANTINE_SCHEMA,
        PartitionSpec("serial", "file_id"),
    )
    lines = materialize(parse_histories(read_table(spark, data_dir, "history_files")))
    quarantine.insert_new(lines.filter("reason is not null"), ["file_id"])
    bars.insert_new(lines.filter("reason is null"), ["file_id"])
    return bars.read()


def read_loaded_symbol(spark: SparkSession, output_dir: str, symbol: str) -> DataFrame:
    """Read one symbol's bars from the :func:`history_load` output, scanning only its partition."""
    symbol_filter = spark.range(1).select(F.lit(symbol).alias("symbol"))
    return VersionedTable(spark, f"{output_dir}/bars").read_near(symbol_filter)


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downloaded lines that a load would quarantine, by symbol and reason."""
    lines = parse_histories(read_table(spark, data_dir, "history_files"))
    return (
        lines.filter("reason is not null")
        .groupBy("symbol", "reason")
        .agg(F.count("*").alias("lines"), F.count_distinct("file_id").alias("files"))
    )


def history_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the downloaded bars into the ``history`` table and return it with each bar's origin.

    The table is initialized from the daily bars. The latest download of each bar is kept, so the
    merge is idempotent and order-independent.
    """
    output_path = output_folder(spark, output_dir, "history-refresh")
    daily_bars = normalize_bar_versions(read_table(spark, data_dir, "daily_bars"))
    table = VersionedTable.create(
        spark,
        f"{output_path}/history",
        current_versions(daily_bars).schema,
        PartitionSpec("year", "ts"),
        BAR_KEY,
    )
    if table.version == 0:
        _initialize_history(table, daily_bars)
    updates = normalize_bar_versions(read_table(spark, data_dir, "bar_updates"))
    table.merge(updates, current_versions, versioned_by=VERSION_ORDER)
    origin = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("bar_id").isNull(), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *BAR_KEY, *BAR_VALUES, origin.alias("origin"), "fetched_at"
    )


def _initialize_history(table: VersionedTable, versions: DataFrame) -> None:
    """Write the initial history, shuffling once by time to both deduplicate and group bars by file.

    A skewed day could consist of duplicates of one bar, so in that case each task deduplicates
    locally before the shuffle.
    """
    repartitioned = repartition_by_day_blocks(versions, "ts")
    if repartitioned is None:
        table.put(current_versions(versions))
    else:
        with_partition = repartitioned.withColumn(PARTITION, table.layout.partition())
        table.put(
            current_versions(with_partition, within=[PARTITION, DAY_BLOCK]),
            grouped=True,
        )


def bars_history(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the unmodified daily bars for ``symbols``, defaulting to the watchlist.

    ``first_day`` and ``last_day`` restrict the result to an inclusive UTC date range.
    """
    bars = read_with_date_partitions(spark, data_dir, "daily_bars")
    bars = filter_date_range(bars, "ts", first_day, last_day)
    requested_symbols = resolve_symbols(spark, data_dir, symbols)
    return filter_by_symbols(bars, requested_symbols).select(
        *BAR_ID_COLUMNS, *BAR_VALUES
    )


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's opening prices in time order, numbered by ``seq``."""
    opens = read_table(spark, data_dir, "daily_bars").select(
        "symbol", *BAR_ORDER, "open"
    )
    series = add_row_numbers(opens, SYMBOL, BAR_ORDER, "seq")
    return series.select("symbol", "seq", "bar_id", "ts", "open").orderBy(
        "symbol", "seq"
    )


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily bar for each symbol, even if it is incomplete."""
    return latest_rows(read_table(spark, data_dir, "daily_bars"), SYMBOL, BAR_ORDER)
