"""Stream bars for requested symbols, each with its own lookback and bar interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lonepine.functions.times import MINUTES_PER_DAY, interval_start, utc_date
from lonepine.functions.values import is_finite
from lonepine.operators import bars
from lonepine.operators.forest.model import Forests
from lonepine.operators.polls import score_batch
from lonepine.plans.common import resolve_bar_requests, load_main_forests
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import materialize, output_folder
from lonepine.sources.tables import stream_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable
from lonepine.streaming.live_job import StreamingJob, for_each_batch
from lonepine.streaming.ticks import LiveBars

DAY = list(bars.TRADING_DAY_KEY)
KEY = list(bars.REQUESTED_BAR_KEY)
MAX_LOOKBACK_DAYS = max(filter(None, bars.LOOKBACK_DAYS.values()))

DAY_FIELDS = "symbol string, day date, bar_start timestamp"
REQUESTED_BAR_FIELDS = (
    "symbol string, lookback string, bar_interval string, bar_start timestamp, open double, "
    "is_newest boolean, raw_score double, anomaly_label int"
)


def stream_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    lookback: str | None = None,
    bar_interval: str | None = None,
    newest_only: bool = False,
) -> DataFrame:
    """Return the scored live bars for each watchlist request, optionally only the latest.

    ``symbols`` replaces the watchlist, and ``lookback`` and ``bar_interval`` override its
    settings. Requests are persisted on the first run and reused after a restart.
    """
    resolved_requests = resolve_bar_requests(
        spark, data_dir, symbols, lookback, bar_interval
    )
    overrides = {"lookback": lookback, "bar_interval": bar_interval}
    overrides = {
        name: value for name, value in overrides.items() if value or symbols is not None
    }
    folder = output_folder(spark, output_dir, "live-watchlist")
    results = ResultFolder(spark, folder, {"symbols": symbols, **overrides})
    requests = results.table("requests", lambda: resolved_requests)
    ticks = stream_table(spark, data_dir, "trade_ticks")
    job = maintain_requested_bars(
        ticks, requests, load_main_forests(spark, data_dir, model_dir), folder
    )
    return job.run(every).filter(F.col("is_newest") | F.lit(not newest_only))


def maintain_requested_bars(
    ticks: DataFrame, requests: DataFrame, forests: Forests, folder: str
) -> StreamingJob:
    """Upsert changed bars into ``requested_bars`` and delete those outside their lookback.

    Trades are deduplicated and aggregated at the finest bar interval. Each batch then resamples
    only the days it touches or shifts back in a lookback window, and scores only changed bars.
    Forests are loaded only for the requested symbols.
    """
    spark, requests = ticks.sparkSession, materialize(requests)
    requested_nodes = bars.filter_by_symbols(forests.nodes(), requests)
    forests = Forests(
        requested_nodes, forests.keys, forests.features, forests.standard
    ).for_many_batches()
    base_bars = LiveBars(spark, f"{folder}/finest", minutes=bars.FINEST_MINUTES)
    calendar = VersionedTable.create(
        spark, f"{folder}/days", DAY_FIELDS, PartitionSpec("hash", "symbol")
    )
    table = VersionedTable.create(
        spark,
        f"{folder}/requested_bars",
        REQUESTED_BAR_FIELDS,
        PartitionSpec("day", "bar_start"),
        KEY,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        trades = bars.filter_by_symbols(batch.filter(is_finite("price")), requests)
        base_bars.add(trades, batch_id)
        days = materialize(_affected_days(trades, calendar))
        rebuilt = materialize(
            _build_requested_bars(days, requests, base_bars.table.read_partitions(days))
        )
        existing = table.read_partitions(days).withColumn("day", utc_date("bar_start"))
        existing = existing.join(days, DAY, "left_semi").select(*rebuilt.columns)
        expired = existing.join(rebuilt, KEY, "left_anti")
        table.put(score_batch(rebuilt.subtract(existing), forests), removed=expired)
        # Update the calendar last so that a replayed batch computes the same affected days.
        calendar.put(days.filter("is_new"))

    return StreamingJob([for_each_batch(ticks, folder, process_batch)], table.read)


def _affected_days(trades: DataFrame, calendar: VersionedTable) -> DataFrame:
    """Return the days in ``trades``, plus recent stored days whose rank is shifted by new days."""
    midnight = interval_start("ts", MINUTES_PER_DAY).alias("bar_start")
    batch_days = materialize(
        trades.select("symbol", utc_date("ts").alias("day"), midnight).distinct()
    )
    existing_days = calendar.read_near(batch_days).join(
        batch_days, "symbol", "left_semi"
    )
    days = bars.rank_days_by_recency(
        batch_days.withColumn("in_batch", F.lit(True))
        .unionByName(existing_days.withColumn("in_batch", F.lit(False)))
        .groupBy(*batch_days.columns)
        .agg(F.max("in_batch").alias("is_touched"), F.min("in_batch").alias("is_new"))
    )
    rank_shift = F.count_if("is_new").over(
        Window.partitionBy("symbol").orderBy("days_back")
    )
    was_in_lookback = F.col("days_back") - F.col("pushed") <= MAX_LOOKBACK_DAYS
    return days.withColumn("pushed", rank_shift).filter(
        F.col("is_touched") | (F.col("pushed") > 0) & was_in_lookback
    )


def _build_requested_bars(
    days: DataFrame, requests: DataFrame, base_bars: DataFrame
) -> DataFrame:
    resampled = bars.resample_for_requests(
        base_bars, bars.requests_by_day(days, requests)
    )
    with_day_rank = resampled.withColumn("day", utc_date("bar_start")).join(
        days.drop("bar_start"), DAY
    )
    last_bar_start = F.max("bar_start").over(
        Window.partitionBy(*DAY, "lookback", "bar_interval")
    )
    is_newest = (F.col("days_back") == 1) & (F.col("bar_start") == last_bar_start)
    return with_day_rank.select(*KEY, "open", is_newest.alias("is_newest"))
