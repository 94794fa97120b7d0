"""Ingest polled bars. Each poll returns the whole day so far, so bars repeat across polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.operators.bars import BAR_KEY, POLL_ORDER
from lonepine.operators.cleaning import drop_invalid_rows, is_complete
from lonepine.operators.ordering import latest_rows
from lonepine.operators.polls import POLLED_OPEN_COLUMNS
from lonepine.sources.scratch import output_folder
from lonepine.sources.tables import BAR_VALUE_FIELDS, stream_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable
from lonepine.streaming.live_job import (
    StreamingJob,
    for_each_batch,
    read_parquet_sink,
    parquet_sink,
)

POLLED_OPEN_FIELDS = (
    "poll_id bigint, symbol string, polled_at timestamp, ts timestamp, open double"
)
CURRENT_BAR_FIELDS = f"symbol string, ts timestamp, poll_id bigint, polled_at timestamp, {BAR_VALUE_FIELDS}"


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the opening price of every complete polled bar, without deduplication."""
    polls = stream_table(spark, data_dir, "poll_bars")
    return ingest_polls(polls, output_folder(spark, output_dir, "ingest")).run(every)


def ingest_polls(polls: DataFrame, folder: str) -> StreamingJob:
    """Write each bar's model feature, routing bars with null or NaN to a separate partition.

    Each batch reports its ``dropped_rows`` in the observed metric ``cleaning``.
    """
    validated = polls.select(*POLLED_OPEN_COLUMNS, is_complete(polls).alias("complete"))
    observed = validated.observe(
        "cleaning", F.count_if(~F.col("complete")).alias("dropped_rows")
    )
    writer = parquet_sink(observed, f"{folder}/opens").partitionBy("complete")
    return StreamingJob(
        [writer],
        lambda: _read_ingested_polls(polls.sparkSession, folder, complete=True),
    )


def dropped_rows(spark: SparkSession, folder: str) -> int:
    """Count the rows rejected by :func:`ingest_polls` across all runs in this folder."""
    return _read_ingested_polls(spark, folder, complete=False).count()


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert polled bars and return the latest version of each."""
    polls = stream_table(spark, data_dir, "poll_bars")
    return upsert_current_bars(
        polls, output_folder(spark, output_dir, "bar-upsert")
    ).run(every)


def upsert_current_bars(polls: DataFrame, folder: str) -> StreamingJob:
    """Upsert the most recently polled valid version of each bar, regardless of arrival order."""
    bars = CurrentBars(polls.sparkSession, folder)
    return StreamingJob(
        [for_each_batch(polls, folder, lambda batch, _: bars.upsert(batch))], bars.read
    )


class CurrentBars:
    """The ``current_bars`` table, with one row per symbol and bar timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable.create(
            spark,
            f"{folder}/current_bars",
            CURRENT_BAR_FIELDS,
            PartitionSpec("day", "ts"),
            BAR_KEY,
        )

    def upsert(self, polls: DataFrame) -> None:
        self._table.merge(
            drop_invalid_rows(polls), lambda df: latest_rows(df, BAR_KEY, POLL_ORDER)
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _read_ingested_polls(spark: SparkSession, folder: str, complete: bool) -> DataFrame:
    df = read_parquet_sink(
        spark, f"{folder}/opens", f"{POLLED_OPEN_FIELDS}, complete boolean"
    )
    return df.filter(F.col("complete") == complete).drop("complete")
