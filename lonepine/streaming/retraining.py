"""Retrain forests on live bars concurrently with scoring.

Two independent streams share a forest store. The trainer saves new forests after each fit, and
the scorer checks for the latest version before each batch. Saves are atomic, so the scorer never
blocks on the trainer or reads a partially written forest.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.operators.bars import filter_by_symbols
from lonepine.operators.cleaning import drop_invalid_rows
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.forest.scoring import score_and_persist_forests
from lonepine.operators.labels import score_ranges
from lonepine.operators.polls import POLLED_BAR_KEY, polled_opens
from lonepine.operators.skew import union_all
from lonepine.plans.common import OPEN, read_clean_bars, per_symbol_training_set
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.scratch import output_folder, scratch_scope
from lonepine.sources.tables import stream_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable
from lonepine.streaming.current_forests import CurrentForests
from lonepine.streaming.live_job import StreamingJob, for_each_batch
from lonepine.streaming.polls import POLLED_OPEN_FIELDS, CurrentBars

RETRAIN_INTERVAL = "1 hour"

VERSIONED_SCORE_FIELDS = (
    f"{POLLED_OPEN_FIELDS}, model_version int, "
    "avg_path_length double, raw_score double, anomaly_score double, anomaly_label int"
)


def stream_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = ForestParams(),
    every: str | None = None,
    retrain_every: str = RETRAIN_INTERVAL,
) -> DataFrame:
    """Score the polls while a second stream retrains the forests on them.

    Returns one row per poll and valid bar, with the ``model_version`` that scored it: the latest
    committed version at the start of its batch.
    """
    job = score_and_retrain(
        stream_table(spark, data_dir, "poll_bars"),
        read_clean_bars(spark, data_dir),
        output_folder(spark, output_dir, "retrain"),
        params,
        retrain_every,
    )
    return job.run(every)


def score_and_retrain(
    polls: DataFrame,
    history: DataFrame,
    folder: str,
    params: ForestParams = ForestParams(),
    retrain_every: str = RETRAIN_INTERVAL,
) -> StreamingJob:
    """Combine the scorer and trainer into one job, with a separate trigger for the trainer."""
    store = ForestStore(polls.sparkSession, f"{folder}/forests", OPEN)
    (trainer,) = retrain_on_polls(
        polls, history, store, f"{folder}/trainer", params
    ).writers
    scorer = score_with_latest_forests(polls, store, f"{folder}/scorer")
    return replace(scorer, slow_writers=[(trainer, retrain_every)])


def retrain_on_polls(
    polls: DataFrame,
    history: DataFrame,
    store: ForestStore,
    folder: str,
    params: ForestParams = ForestParams(),
) -> StreamingJob:
    """Retrain forests for each batch's symbols on their cleaned history and current live bars.

    An empty store is bootstrapped from the history alone. Use a long trigger interval for this job.
    """
    live_bars = CurrentBars(polls.sparkSession, folder)
    history = history.select("bar_id", "symbol", "ts", "open")

    def train_and_save(opens: DataFrame) -> None:
        # Fit each forest and score its bars in the same task to avoid shuffling the forests.
        fitted = per_symbol_training_set(opens).fit(params)
        scored, forests = score_and_persist_forests(
            fitted, without=("bar_id", "ts", "open")
        )
        store.save(forests, score_ranges(scored, forests.keys))

    def process_batch(batch: DataFrame, _: int) -> None:
        live_bars.upsert(batch)
        opens = union_all([history, live_bars.read().select("symbol", "ts", "open")])
        train_and_save(
            filter_by_symbols(
                opens, drop_invalid_rows(batch).select("symbol").distinct()
            )
        )

    if store.version == 0:
        with scratch_scope():
            train_and_save(history)
    return StreamingJob([for_each_batch(polls, folder, process_batch)], store.catalog)


def score_with_latest_forests(
    polls: DataFrame, store: ForestStore, folder: str
) -> StreamingJob:
    """Score each batch with the latest model version, normalized to its training score range.

    Bars whose symbol has no forest yet are kept with a null score.
    """
    table = VersionedTable.create(
        polls.sparkSession,
        f"{folder}/scored_polls",
        VERSIONED_SCORE_FIELDS,
        PartitionSpec("day", "polled_at"),
    )
    forests = CurrentForests(store)

    def process_batch(batch: DataFrame, _: int) -> None:
        version = forests.refresh()
        new_bars = table.unseen(polled_opens(batch).distinct(), POLLED_BAR_KEY)
        table.put(forests.score(new_bars).withColumn("model_version", F.lit(version)))

    return StreamingJob([for_each_batch(polls, folder, process_batch)], table.read)
