"""Per-symbol event-time clocks, kept in Spark streaming state, that determine when bars are final.

Spark's watermark follows the maximum event time of the whole feed, so one bad timestamp would
close every symbol's bars. Instead, a symbol's clock advances to the latest bar reached by a quorum
of its own trades. The state holds that time, those trades, and the start times of the open bars.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lonepine.functions.times import MICROS_PER_MINUTE, MINUTES_PER_DAY

DUE, STRAY = "due", "stray"

STATE_FIELDS = "reached bigint, witnesses array<struct<start bigint, tick_id bigint>>, open_bars array<bigint>"


class ClockState(NamedTuple):
    """Per-symbol state. Times are bar starts in microseconds; ``witnesses`` are (start, tick_id)."""

    reached: int | None = None
    witnesses: Iterable[tuple[int, int]] = ()
    open_bars: Iterable[int] = ()


@dataclass(frozen=True)
class SymbolClock:
    """Mark a bar ``DUE`` once ``witnesses`` trades of its symbol are ``wait_minutes`` past its start.

    A new bar more than ``most_days_ahead`` days ahead of the clock is marked ``STRAY``. Its trades
    still count toward the quorum, so a symbol resuming after a long halt loses only the first few.
    With ``idle_minutes``, all of a symbol's bars become due after that much processing time
    without a trade. Such a job never terminates on its own and must be stopped explicitly.
    """

    wait_minutes: int
    witnesses: int = 3
    most_days_ahead: int = 90
    idle_minutes: float | None = None

    def __post_init__(self) -> None:
        if min(self.wait_minutes, self.witnesses, self.most_days_ahead) < 1:
            raise ValueError(
                "wait_minutes, witnesses and most_days_ahead must be at least 1"
            )

    def verdicts(self, trades: DataFrame) -> DataFrame:
        """Emit each batch's bar verdicts from a stream of symbol, bar_start and tick_id."""
        events = trades.select(
            "symbol", F.unix_micros("bar_start").alias("start"), "tick_id"
        )
        capped_events = events.mapInPandas(
            partial(_limit_trades_per_bar, per_bar=self.witnesses), events.schema
        )
        timeout = GroupStateTimeout.NoTimeout
        if self.idle_minutes:
            timeout = GroupStateTimeout.ProcessingTimeTimeout
        bar_verdicts = capped_events.groupBy("symbol").applyInPandasWithState(
            lambda key, batches, state: self._judge(key[0], batches, state),
            "symbol string, start bigint, verdict string",
            STATE_FIELDS,
            "append",
            timeout,
        )
        return bar_verdicts.select(
            "symbol", F.timestamp_micros("start").alias("bar_start"), "verdict"
        )

    def advance(
        self, state: ClockState, events: set[tuple[int, int]]
    ) -> tuple[ClockState, dict[int, str]]:
        """Apply a batch of one symbol's trades and return the new state and the verdicts by bar."""
        wait_micros = self.wait_minutes * MICROS_PER_MINUTE
        latest_events = sorted(events)[-self.witnesses :]
        # On-time trades cannot lag an already seen trade by this much, so its timestamp was wrong.
        retained_events = (
            tuple(event)
            for event in state.witnesses
            if event[0] <= latest_events[0][0] + wait_micros
        )
        quorum = sorted({*latest_events, *retained_events})[-self.witnesses :]
        clock_time, new_bars = state.reached, {start for start, _ in events} - set(
            state.open_bars
        )
        if len(quorum) == self.witnesses and (
            clock_time is None or clock_time < quorum[0][0]
        ):
            clock_time = quorum[0][0]

        bars, verdicts = sorted({*new_bars, *state.open_bars}), {}
        if clock_time is not None:
            max_start = (
                clock_time + self.most_days_ahead * MINUTES_PER_DAY * MICROS_PER_MINUTE
            )
            verdicts = {
                start: DUE for start in bars if start + wait_micros <= clock_time
            }
            verdicts |= {start: STRAY for start in new_bars if start > max_start}
        return (
            ClockState(clock_time, quorum, [b for b in bars if b not in verdicts]),
            verdicts,
        )

    def _judge(
        self, symbol: str, batches: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state = ClockState(*(group_state.getOption or ()))
        if group_state.hasTimedOut:
            state, verdicts = state._replace(open_bars=[]), dict.fromkeys(
                state.open_bars, DUE
            )
        else:
            event_batches = (
                zip(pdf["start"].tolist(), pdf["tick_id"].tolist()) for pdf in batches
            )
            state, verdicts = self.advance(state, set().union(*event_batches))
        group_state.update(tuple(state))
        if self.idle_minutes and state.open_bars:
            group_state.setTimeoutDuration(max(1, round(self.idle_minutes * 60_000)))
        if verdicts:
            yield pd.DataFrame(verdicts.items(), columns=["start", "verdict"]).assign(
                symbol=symbol
            )


def _limit_trades_per_bar(
    batches: Iterator[pd.DataFrame], per_bar: int
) -> Iterator[pd.DataFrame]:
    """Keep only enough trades per bar for a quorum, to limit skew from high-volume symbols."""
    buffer = []
    for batch in batches:
        deduplicated = (
            pd.concat([*buffer, batch]).drop_duplicates().sort_values("tick_id")
        )
        buffer = [deduplicated.groupby(["symbol", "start"], dropna=False).tail(per_bar)]
        if len(buffer[0]) > 2 * len(batch):
            yield buffer.pop()
    yield from buffer
