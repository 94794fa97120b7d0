"""Live monitor that trains on historical bars, then scores and persists every polled bar."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.operators.bars import create_symbols_df
from lonepine.operators.cleaning import drop_invalid_rows
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.polls import history_timeline, live_timeline
from lonepine.plans.common import MAIN_PARAMS, OPEN, per_symbol_training_set
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import output_folder
from lonepine.sources.tables import read_table, stream_table
from lonepine.streaming.live_job import BatchLog, StreamingJob, parquet_sink
from lonepine.streaming.scoring import score_latest_bars, store_scored_polls

TIMELINE_FIELDS = (
    "symbol string, ts timestamp, open double, poll_id bigint, status string"
)

# Batch id for historical rows in the timeline. It precedes the first micro-batch, which has id 0.
HISTORY_BATCH = -1


def live_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    params: ForestParams = MAIN_PARAMS,
    symbols: Sequence[str] | None = None,
    newest_only: bool = False,
) -> DataFrame:
    """Train forests on the daily bars and score every polled bar whose symbol has a forest.

    ``symbols`` limits the job to those symbols, and ``newest_only`` to the latest bar of each poll.
    """
    inputs = [
        read_table(spark, data_dir, "daily_bars"),
        stream_table(spark, data_dir, "poll_bars"),
        stream_table(spark, data_dir, "poll_log"),
    ]
    if symbols is not None:
        selected_symbols = [
            row.symbol for row in create_symbols_df(spark, symbols).collect()
        ]
        inputs = [df.filter(F.col("symbol").isin(selected_symbols)) for df in inputs]
    folder = output_folder(spark, output_dir, "monitor")
    return monitor(*inputs, folder, params, newest_only).run(every)


def monitor(
    history: DataFrame,
    polls: DataFrame,
    poll_log: DataFrame,
    folder: str,
    params: ForestParams = MAIN_PARAMS,
    newest_only: bool = False,
) -> StreamingJob:
    """Train ``forests`` once and return the streaming job that scores the polls.

    The job maintains ``scored_polls``, ``timeline`` and ``failed_polls``. With ``newest_only``, the
    updatable ``newest_bars`` table replaces the first two. A restart reuses the saved forests, even
    if the history has changed.
    """
    spark = history.sparkSession
    results = ResultFolder(
        spark, folder, {**asdict(params), "newest_only": newest_only}
    )
    store = ForestStore(spark, f"{results.path}/forests", OPEN)
    if store.version == 0:
        store.save(per_symbol_training_set(drop_invalid_rows(history)).fit(params))
    failed_polls_writer = parquet_sink(
        poll_log.filter("error_text is not null"), f"{folder}/failed_polls"
    )
    if newest_only:
        scoring_job = score_latest_bars(polls, store.load(), folder)
        return StreamingJob(
            [*scoring_job.writers, failed_polls_writer], scoring_job.result
        )

    timeline = BatchLog(spark, f"{folder}/timeline", TIMELINE_FIELDS)
    timeline.write(HISTORY_BATCH, lambda: history_timeline(history))

    def append_to_timeline(scored_df: DataFrame, batch_id: int) -> None:
        timeline.write(batch_id, lambda: live_timeline(scored_df))

    scoring_job = store_scored_polls(polls, store.load(), folder, append_to_timeline)
    return StreamingJob([*scoring_job.writers, failed_polls_writer], scoring_job.result)
