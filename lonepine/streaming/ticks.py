"""Streaming jobs that consume the trade feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.functions.times import interval_start, more_than_minutes_apart
from lonepine.functions.values import finite_or_null, is_finite
from lonepine.operators.bars import (
    deduplicate_trades,
    finalize_bars,
    merge_partial_bars,
    build_partial_bars,
)
from lonepine.operators.forest.model import Forests
from lonepine.operators.polls import score_batch
from lonepine.operators.skew import skew_aware_join, union_all
from lonepine.operators.summary import basic_statistics
from lonepine.plans.common import load_main_forests
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import SCHEMAS, SYMBOL, stream_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable
from lonepine.streaming.live_job import BatchLog, StreamingJob, for_each_batch
from lonepine.streaming.symbol_clock import DUE, STRAY, SymbolClock

BAR_MINUTES = 60
MAX_MINUTES_LATE = 60
MAX_MINUTES_EARLY = 5
CLOCK = SymbolClock(wait_minutes=BAR_MINUTES + MAX_MINUTES_LATE)
LIVE_BAR_KEY = ("symbol", "bar_start")

TRADE_TYPE = "struct<ts timestamp, tick_id bigint, price double>"
BAR_FIELDS = (
    "symbol string, bar_start timestamp, open double, high double, low double, close double, "
    "volume bigint, trades bigint"
)
LIVE_BAR_FIELDS = f"{BAR_FIELDS}, first_trade {TRADE_TYPE}, last_trade {TRADE_TYPE}"
QUARANTINE_FIELDS = f"{SCHEMAS['trade_ticks']}, reason string"


class LiveBars:
    """Incrementally updated bars, with a ledger of processed trades for deduplication.

    Duplicates of a trade share its ``reported_at``, so ledger lookups are pruned to the batch's
    report times. Each batch writes only the bars it changes and, if ``forests`` is given, scores
    only those.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forests: Forests | None = None,
        minutes: int = BAR_MINUTES,
    ):
        if minutes < 1:
            raise ValueError("a bar lasts at least one minute")
        self._forests = forests and forests.for_many_batches()
        self._minutes = minutes
        score_fields = (
            "" if forests is None else ", raw_score double, anomaly_label int"
        )
        schema = LIVE_BAR_FIELDS + score_fields
        self.table = VersionedTable.create(
            spark,
            f"{folder}/bars",
            schema,
            PartitionSpec("day", "bar_start"),
            LIVE_BAR_KEY,
        )
        self._ledger = VersionedTable.create(
            spark,
            f"{folder}/counted_trades",
            "tick_id bigint, reported_at timestamp",
            PartitionSpec("day", "reported_at"),
        )

    def add(self, ticks: DataFrame, batch_id: int) -> None:
        self.count(self.uncounted(ticks), batch_id)

    def uncounted(self, ticks: DataFrame) -> DataFrame:
        """Return the deduplicated, priced trades not yet in the ledger, with their ``bar_start``."""
        trades = deduplicate_trades(ticks, ["ts", "reported_at", "quantity"])
        new_trades = self._ledger.unseen(trades, ["tick_id"])
        return materialize(
            new_trades.withColumn("bar_start", interval_start("ts", self._minutes))
        )

    def count(self, trades: DataFrame, batch_id: int) -> None:
        # The batch ID keeps the merge idempotent if the job stops between the two writes.
        self.table.merge(
            build_partial_bars(trades, LIVE_BAR_KEY), self._revise, batch_id
        )
        self._ledger.put(trades)

    def read(self) -> DataFrame:
        return self.table.read().drop("first_trade", "last_trade")

    def _revise(self, partial_bars: DataFrame) -> DataFrame:
        merged = merge_partial_bars(partial_bars, LIVE_BAR_KEY)
        bars = finalize_bars(merged, [*LIVE_BAR_KEY, "first_trade", "last_trade"])
        return bars if self._forests is None else score_batch(bars, self._forests)


def stream_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    bar_minutes: int = BAR_MINUTES,
) -> DataFrame:
    """Deduplicate the trade feed and aggregate it into bars, hourly by default."""
    ticks = stream_table(spark, data_dir, "trade_ticks")
    return maintain_bars(
        ticks, output_folder(spark, output_dir, "bars"), bar_minutes
    ).run(every)


def maintain_bars(
    ticks: DataFrame, folder: str, minutes: int = BAR_MINUTES
) -> StreamingJob:
    """Incrementally update a bar table, with no cutoff for late-arriving trades."""
    bars = LiveBars(ticks.sparkSession, folder, minutes=minutes)
    return StreamingJob([for_each_batch(ticks, folder, bars.add)], bars.read)


def stream_closed_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    idle_minutes: float | None = None,
) -> DataFrame:
    """Return the finalized hourly bars, which on-time trades can no longer change.

    A bar is final once three trades of its symbol are at least an hour past its end. A
    long-running job can also close a symbol's remaining bars after ``idle_minutes`` of inactivity.
    """
    if idle_minutes and every is None:
        raise ValueError("only a job that keeps running can tell that a symbol is idle")
    ticks = stream_table(spark, data_dir, "trade_ticks")
    folder = output_folder(spark, output_dir, "closed-bars")
    return publish_closed_bars(
        ticks, folder, replace(CLOCK, idle_minutes=idle_minutes)
    ).run(every)


def publish_closed_bars(
    ticks: DataFrame, folder: str, clock: SymbolClock = CLOCK
) -> StreamingJob:
    """Publish each bar once, append-only, for consumers that cannot handle updates.

    A bar moves from ``open/bars`` to ``closed_bars`` when its symbol's ``clock`` marks it as due.
    Each batch reads only the day partitions of those bars and of its own trades. Every trade ends
    up in one of the two tables, or in ``quarantine`` with a reason: it has no finite price, was
    reported too late or before its event time, is far ahead of its symbol's clock, or belongs to
    an already published bar. Files may arrive out of order.
    """
    spark = ticks.sparkSession
    key = list(LIVE_BAR_KEY)
    open_bars = LiveBars(spark, f"{folder}/open")
    closed_bars = VersionedTable.create(
        spark, f"{folder}/closed_bars", BAR_FIELDS, PartitionSpec("day", "bar_start")
    )
    quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_FIELDS)

    def ingest_trades(trades: DataFrame, future_bars: DataFrame, batch_id: int) -> None:
        new_trades = skew_aware_join(
            open_bars.uncounted(trades.filter("reason is null")),
            future_bars,
            key,
            "left",
        )
        is_far_ahead = F.col("verdict").isNotNull()
        accepted = materialize(
            closed_bars.unseen(new_trades.filter(~is_far_ahead), key)
        )
        reason = F.when(is_far_ahead, "far ahead of its symbol").otherwise(
            "bar already published"
        )
        rejected = new_trades.join(accepted, "tick_id", "left_anti").select(
            *ticks.columns, reason
        )
        quarantine.write(
            batch_id, lambda: trades.filter("reason is not null").union(rejected)
        )
        open_bars.count(accepted, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        verdict = F.col("verdict")
        trades = batch.filter(verdict.isNull()).select(*tagged_ticks.columns)
        ingest_trades(
            trades, batch.filter(verdict == STRAY).select(*key, "verdict"), batch_id
        )
        due_keys = batch.filter(verdict == DUE).select(*key)
        final_bars = materialize(
            open_bars.table.read_near(due_keys).join(due_keys, key, "left_semi")
        )
        closed_bars.insert_new(final_bars, key)
        open_bars.table.put(final_bars.limit(0), removed=final_bars)

    is_early = more_than_minutes_apart("reported_at", "ts", MAX_MINUTES_EARLY)
    tagged_ticks = ticks.withColumn(
        "reason", _quarantine_reason().when(is_early, "dated after its report")
    )
    valid_ticks = tagged_ticks.filter("reason is null")
    verdicts = clock.verdicts(
        valid_ticks.withColumn("bar_start", interval_start("ts", BAR_MINUTES))
    )
    return StreamingJob(
        [for_each_batch(union_all([tagged_ticks, verdicts]), folder, process_batch)],
        closed_bars.read,
    )


def stream_ticks_to_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Aggregate on-time trades into hourly bars and score them with the saved main forests."""
    folder = output_folder(spark, output_dir, "tick-scores")
    ticks = stream_table(spark, data_dir, "trade_ticks")
    return score_hourly_bars(
        ticks, load_main_forests(spark, data_dir, model_dir), folder
    ).run(every)


def score_hourly_bars(ticks: DataFrame, forests: Forests, folder: str) -> StreamingJob:
    """Maintain scored ``bars``, routing late and unpriced ticks to ``quarantine`` with a reason."""
    spark = ticks.sparkSession
    bars = LiveBars(spark, folder, forests)
    quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_FIELDS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tagged_ticks = batch.withColumn("reason", _quarantine_reason())
        quarantine.write(batch_id, lambda: tagged_ticks.filter("reason is not null"))
        bars.add(tagged_ticks.filter("reason is null"), batch_id)

    writer = for_each_batch(ticks, folder, process_batch)
    return StreamingJob(
        [writer], lambda: bars.read().drop("high", "low", "close", "volume")
    )


def stream_running_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute per-symbol summary statistics over all trade prices received so far."""
    ticks = stream_table(spark, data_dir, "trade_ticks")
    return maintain_price_profile(
        ticks, output_folder(spark, output_dir, "live-profile")
    ).run(every)


def maintain_price_profile(ticks: DataFrame, folder: str) -> StreamingJob:
    """Upsert changed statistics into ``profile`` after each batch; state is one row per symbol."""
    count, *statistics = basic_statistics(F.col("price"))
    missing_count = F.count_if(F.col("price").isNull()).alias("missing_rows")
    profile = (
        ticks.withColumn("price", finite_or_null("price"))
        .groupBy("symbol")
        .agg(count, missing_count, *statistics, F.max("ts").alias("last_ts"))
    )
    table = VersionedTable.create(
        ticks.sparkSession,
        f"{folder}/profile",
        profile.schema,
        PartitionSpec("hash", "symbol"),
        SYMBOL,
    )
    writer = for_each_batch(profile, folder, lambda updates, _: table.put(updates))
    return StreamingJob([writer.outputMode("update")], table.read)


def _quarantine_reason() -> Column:
    is_late = more_than_minutes_apart("ts", "reported_at", MAX_MINUTES_LATE)
    return F.when(~is_finite("price"), "no finite price").when(
        is_late, "reported too late"
    )
