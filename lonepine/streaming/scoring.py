"""Score streams of polled bars with static, pretrained forests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.scores import is_flagged, threshold_label
from lonepine.functions.times import utc_date
from lonepine.operators.bars import BAR_KEY, POLL_ORDER
from lonepine.operators.cleaning import is_clean
from lonepine.operators.forest.model import Forests
from lonepine.operators.ordering import earliest_rows, latest_rows
from lonepine.operators.polls import (
    POLLED_BAR_KEY,
    POLLED_OPEN_COLUMNS,
    polled_opens,
    score_batch,
    score_batch_normalized,
)
from lonepine.plans.common import (
    read_clean_opens,
    history_score_ranges,
    load_main_forests,
)
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import stream_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable
from lonepine.streaming.live_job import BatchLog, StreamingJob, for_each_batch
from lonepine.streaming.polls import POLLED_OPEN_FIELDS

BOTH_SCALES_FIELDS = (
    "poll_id bigint, symbol string, ts timestamp, open double, "
    "raw_score double, anomaly_label int, scaled_score double, scaled_label int"
)
LATEST_BAR_FIELDS = f"{POLLED_OPEN_FIELDS}, raw_score double, anomaly_label int"
SCORED_POLL_FIELDS = (
    "poll_id bigint, ts timestamp, symbol string, polled_at timestamp, open double, "
    "avg_path_length double, raw_score double, anomaly_label int"
)
ALERT_FIELDS = (
    "symbol string, ts timestamp, poll_id bigint, polled_at timestamp, "
    "open double, scaled_score double"
)


def stream_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute raw and normalized scores for each valid polled bar with its symbol's saved forest."""
    folder = output_folder(spark, output_dir, "score")
    polls = stream_table(spark, data_dir, "poll_bars")
    return score_polls(polls, *_load_detector(spark, data_dir, model_dir), folder).run(
        every
    )


def score_polls(
    polls: DataFrame, forests: Forests, ranges: DataFrame, folder: str
) -> StreamingJob:
    """Emit each scorable row in the batch it arrives in, with raw and normalized scores and labels.

    Raw scores rarely trigger an alert; ``ranges`` normalizes them to the historical score range.
    """
    forests = forests.for_many_batches()
    batch_log = BatchLog(polls.sparkSession, f"{folder}/scores", BOTH_SCALES_FIELDS)

    def score_and_label(batch: DataFrame) -> DataFrame:
        return _score_and_scale(batch, forests, ranges).select(
            "poll_id",
            *BAR_KEY,
            "open",
            "raw_score",
            threshold_label("raw_score").alias("anomaly_label"),
            "scaled_score",
            "scaled_label",
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_log.write(batch_id, lambda: score_and_label(batch))

    return StreamingJob([for_each_batch(polls, folder, process_batch)], batch_log.read)


def stream_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the latest bar of each poll, omitting polls whose latest bar is invalid."""
    folder = output_folder(spark, output_dir, "latest")
    polls = stream_table(spark, data_dir, "poll_bars")
    return score_latest_bars(
        polls, load_main_forests(spark, data_dir, model_dir), folder
    ).run(every)


def score_latest_bars(polls: DataFrame, forests: Forests, folder: str) -> StreamingJob:
    """Score only the latest bar of each poll.

    An incomplete latest bar is stored without a score, so that an older bar from the same poll
    cannot replace it by arriving in another batch.
    """
    forests = forests.for_many_batches()
    table = VersionedTable.create(
        polls.sparkSession,
        f"{folder}/newest_bars",
        LATEST_BAR_FIELDS,
        PartitionSpec("serial", "poll_id"),
        ["poll_id"],
    )

    def get_latest_per_poll(df: DataFrame) -> DataFrame:
        return latest_rows(df, ["poll_id"], ["ts"])

    def process_batch(batch: DataFrame, _: int) -> None:
        opens = batch.withColumn("open", F.when(is_clean(batch), F.col("open")))
        table.merge(
            score_batch(
                get_latest_per_poll(opens.select(*POLLED_OPEN_COLUMNS)), forests
            ),
            get_latest_per_poll,
        )

    writer = for_each_batch(polls, folder, process_batch)
    return StreamingJob([writer], lambda: table.read().dropna(subset="raw_score"))


def stream_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Persist every scored poll and summarize the stored rows by symbol and day.

    The job processes one file, then restarts from its checkpoint to process the rest. This
    exposes an unrecoverable output folder at startup rather than after an outage.
    """
    folder = output_folder(spark, output_dir, "sink")
    forests = load_main_forests(spark, data_dir, model_dir).for_many_batches()
    rate_limited_polls = stream_table(
        spark, data_dir, "poll_bars", maxFilesPerTrigger="1"
    )
    store_scored_polls(rate_limited_polls, forests, folder).step()
    return (
        store_scored_polls(stream_table(spark, data_dir, "poll_bars"), forests, folder)
        .run(every)
        .groupBy("symbol", utc_date("polled_at").alias("poll_date"))
        .agg(
            F.count_distinct("poll_id").alias("polls"),
            F.count("*").alias("stored_rows"),
            F.count_distinct("ts").alias("distinct_bars"),
            F.count_if(is_flagged()).alias("flagged_rows"),
            F.max("raw_score").alias("max_raw_score"),
        )
    )


def store_scored_polls(
    polls: DataFrame,
    forests: Forests,
    folder: str,
    on_new_rows: Callable[[DataFrame, int], None] | None = None,
) -> StreamingJob:
    """Append scored bars to ``scored_polls``, deduplicated by poll and bar.

    ``on_new_rows`` is called with each batch's new rows and batch ID just before the write.
    """
    forests = forests.for_many_batches()
    table = VersionedTable.create(
        polls.sparkSession,
        f"{folder}/scored_polls",
        SCORED_POLL_FIELDS,
        PartitionSpec("day", "polled_at"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_bars = table.unseen(polled_opens(batch).distinct(), POLLED_BAR_KEY)
        scored = score_batch(new_bars, forests).dropna(subset="raw_score")
        if on_new_rows is not None:
            scored = materialize(scored)
            on_new_rows(scored, batch_id)
        table.put(scored)

    return StreamingJob([for_each_batch(polls, folder, process_batch)], table.read)


def stream_first_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return one alert per live bar ever flagged, from the earliest poll that flagged it."""
    folder = output_folder(spark, output_dir, "alerts")
    polls = stream_table(spark, data_dir, "poll_bars")
    return alert_once_per_bar(
        polls, *_load_detector(spark, data_dir, model_dir), folder
    ).run(every)


def alert_once_per_bar(
    polls: DataFrame, forests: Forests, ranges: DataFrame, folder: str
) -> StreamingJob:
    """Upsert ``alerts``. A late-arriving earlier poll can replace an alert, but never retract it."""
    forests = forests.for_many_batches()
    table = VersionedTable.create(
        polls.sparkSession,
        f"{folder}/alerts",
        ALERT_FIELDS,
        PartitionSpec("day", "ts"),
        BAR_KEY,
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        anomalies = _score_and_scale(batch, forests, ranges).filter(
            is_flagged("scaled_label")
        )
        table.merge(anomalies, lambda df: earliest_rows(df, BAR_KEY, POLL_ORDER))

    return StreamingJob([for_each_batch(polls, folder, process_batch)], table.read)


def _load_detector(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[Forests, DataFrame]:
    forests = load_main_forests(spark, data_dir, model_dir).for_many_batches()
    return forests, history_score_ranges(read_clean_opens(spark, data_dir), forests)


def _score_and_scale(
    batch: DataFrame, forests: Forests, ranges: DataFrame
) -> DataFrame:
    scored = score_batch_normalized(polled_opens(batch), forests, ranges).dropna(
        subset="raw_score"
    )
    column_mapping = {"anomaly_score": "scaled_score", "anomaly_label": "scaled_label"}
    return scored.withColumnsRenamed(column_mapping)
