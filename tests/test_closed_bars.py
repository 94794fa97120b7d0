"""Test closing bars on per-symbol watermarks that no single trade can advance (synthetic data)."""

import time
from datetime import timedelta
from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lonepine.functions.times import MICROS_PER_MINUTE
from lonepine.sources.tables import stream_table
from lonepine.sources.versioned import VersionedTable
from lonepine.streaming.live_job import parquet_sink
from lonepine.streaming.symbol_clock import (
    DUE,
    STRAY,
    ClockState,
    SymbolClock,
    _limit_trades_per_bar,
)
from lonepine.streaming.ticks import CLOCK, publish_closed_bars, stream_closed_bars
from tests.odd_tables import SESSION_START, write_table

HOUR, YEAR = 60 * MICROS_PER_MINUTE, 365 * 24
MIDNIGHT = SESSION_START.replace(hour=0, minute=0)


def replay(*batches):
    """Replay one symbol's trades; return each batch's bar statuses by hour and the final state."""
    state, ids, statuses = ClockState(), count(), []
    for hours in batches:
        state, batch_statuses = CLOCK.advance(
            state, {(hour * HOUR, next(ids)) for hour in hours}
        )
        statuses.append(
            {start // HOUR: status for start, status in batch_statuses.items()}
        )
    return statuses, state


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a file of on-time trades from (symbol, hour) pairs."""
    landing_dir = tmp_path / "trade_ticks.parquet"
    ids = count()
    landing_dir.mkdir()

    def write_trades(*trades):
        times = [(symbol, MIDNIGHT + timedelta(hours=hour)) for symbol, hour in trades]
        rows = [(next(ids), symbol, ts, ts, 10.0, 1) for symbol, ts in times]
        write_table(landing_dir / f"{next(ids)}.parquet", "trade_ticks", rows)

    return write_trades


def test_bar_is_due_after_three_trades_an_hour_past_its_end():
    statuses, state = replay([0, 0, 0], [1, 2], [2], [2], [0])
    assert statuses == [{}, {}, {}, {0: DUE}, {0: DUE}]
    assert (state.reached, state.open_bars) == (2 * HOUR, [HOUR, 2 * HOUR])


def test_duplicate_trades_do_not_advance_watermark():
    state = ClockState()
    for _ in range(5):
        state, _ = CLOCK.advance(state, {(0, 1), (9 * HOUR, 2)})
    assert state.reached is None


def test_future_dated_trades_do_not_accumulate_while_symbol_is_active():
    statuses, state = replay(*[[0, 0, 0, 48, YEAR]] * 4)
    assert statuses == [{YEAR: STRAY}] * 4 and state.reached == 0


def test_watermark_recovers_after_long_trading_halt():
    statuses, state = replay([0, 0, 0], [YEAR], [YEAR], [YEAR])
    assert statuses[1:] == [{YEAR: STRAY}, {YEAR: STRAY}, {0: DUE}]
    assert state.open_bars == [YEAR * HOUR]


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), st.booleans()), min_size=1), min_size=1
    )
)
def test_on_time_feed_closes_same_bars_regardless_of_batching(steps):
    now, batches = 0, []
    for batch in steps:
        batches.append([(now := now + gap) - delayed for gap, delayed in batch])
    (single_batch_statuses,), _ = replay([hour for batch in batches for hour in batch])
    incremental_statuses, state = replay(*batches)
    assert {hour for statuses in incremental_statuses for hour in statuses} == set(
        single_batch_statuses
    )
    assert len(state.witnesses) <= 3 and len(state.open_bars) <= 4


def test_far_future_trade_does_not_close_bars(spark, tmp_path, deliver):
    def run_and_collect_bars():
        bars = stream_closed_bars(spark, tmp_path, tmp_path / "out")
        return sorted(bars.select("symbol", "trades").collect())

    deliver(("A", 0.1), ("B", 0.1), ("B", 0.2), ("B", 0.3), ("B", YEAR), ("NEW", YEAR))
    assert run_and_collect_bars() == []
    deliver(("A", 0.2), ("A", 0.3), ("B", 0.4), *[("A", 2), ("B", 2.5)] * 3)
    assert run_and_collect_bars() == [("A", 3), ("B", 4)]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "symbol", "reason"
    )
    assert quarantined.collect() == [("B", "far ahead of its symbol")]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint")
    assert sorted(row.symbol for row in state_df.select("key.*").collect()) == [
        "A",
        "B",
        "NEW",
    ]


def test_hot_symbol_trades_are_capped_before_state_update(spark, tmp_path):
    hot_trades = spark.range(0, 90_000, 1, 3).selectExpr(
        "'HOT' as symbol",
        "timestamp_seconds(id % 4 * 3600) as bar_start",
        "id as tick_id",
    )
    hot_trades.write.parquet(f"{tmp_path}/flood")
    statuses = CLOCK.verdicts(
        spark.readStream.schema(hot_trades.schema).parquet(f"{tmp_path}/flood")
    )
    query = (
        parquet_sink(statuses, f"{tmp_path}/verdicts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 2
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    trades_table = hot_trades.withColumnRenamed("bar_start", "start").toArrow()
    batches = (batch.to_pandas() for batch in trades_table.to_batches())
    assert (
        sum(map(len, _limit_trades_per_bar(batches, CLOCK.witnesses)))
        == 4 * CLOCK.witnesses
    )


def test_batch_does_not_read_old_closed_partitions(spark, tmp_path, deliver):
    deliver(*(("A", 24 * day) for day in range(10) for _ in range(3)))
    assert stream_closed_bars(spark, tmp_path, tmp_path / "out").count() == 9
    files = sorted(
        (tmp_path / "out").rglob("part=*/*.parquet"), key=lambda file: file.parent.name
    )
    old_files = {
        file: file.read_bytes()
        for file in files
        if file.parent.name != files[-1].parent.name
    }
    for file in old_files:
        file.write_bytes(b"made-up damage")
    deliver(*[("A", 24 * 10)] * 3)
    stream_closed_bars(spark, tmp_path, tmp_path / "out")
    for file, content in old_files.items():
        file.write_bytes(content)
    published = VersionedTable(spark, f"{tmp_path}/out/closed_bars").read()
    assert len(old_files) >= 3 * 9 and published.count() == 10


def test_running_job_closes_bars_after_idle_timeout(spark, tmp_path, deliver):
    deliver(("A", 0))
    clock = SymbolClock(CLOCK.wait_minutes, idle_minutes=0.001)
    job = publish_closed_bars(
        stream_table(spark, tmp_path, "trade_ticks"), tmp_path / "out", clock
    )
    (query,), closed_bars = job.start("1 second"), VersionedTable(
        spark, f"{tmp_path}/out/closed_bars"
    )
    try:
        deadline = time.monotonic() + 300
        while not (
            query.awaitTermination(1)
            or closed_bars.version
            or time.monotonic() > deadline
        ):
            pass
    finally:
        query.stop()
    assert job.result().select("symbol", "trades").collect() == [("A", 1)]
    with pytest.raises(ValueError, match="keeps running"):
        stream_closed_bars(spark, tmp_path, idle_minutes=5)
