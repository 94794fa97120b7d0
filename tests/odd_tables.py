"""Small input tables covering data quality issues. All symbols, prices and errors are synthetic."""

from datetime import datetime, timedelta, timezone
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lonepine.sources.tables import SCHEMAS
from tests.plain_forest import build_reference_tree

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, event_type string, value double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double",
}
SESSION_START = datetime(2024, 6, 3, 22, 30, tzinfo=timezone.utc)
LIVE_SYMBOLS = ["HOT", "HOT", "HOT", "CALM", "FLAT", "ONE", "NOVOL", "NEW", "A/B é"]


def write_table(path, name, rows):
    fields = [field.split(" ") for field in ALL_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_edge_case_tables(folder):
    rng = np.random.default_rng(1)
    bars = _make_daily_bars(rng)
    poll_log, poll_bars = _make_polls(rng)
    tables = {
        "daily_bars": bars,
        "bar_updates": _make_bar_updates(rng, bars),
        "history_files": _make_history_files(),
        "trade_ticks": _make_trade_ticks(rng),
        "poll_bars": poll_bars,
        "poll_log": poll_log,
        "saved_trees": _make_saved_trees(rng),
        "watchlist": _make_watchlist(),
        "events": _make_events(rng),
        "embeddings": _make_embeddings(rng),
        "lineitem": _make_line_items(rng),
        "bar_faults": _make_faults([bar[0] for bar in bars]),
        "tick_faults": _make_faults(range(-1, 900)),
    }
    for name, rows in tables.items():
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        write_table(folder / f"{name}.parquet", name, shuffled)
    return str(folder)


def _maybe_corrupt(rng, value, corruption_rate=0.03):
    corrupt_values = [None, nan, inf, -inf, 0.0, -value, value * 100]
    return (
        corrupt_values[rng.integers(len(corrupt_values))]
        if rng.random() < corruption_rate
        else value
    )


def _values(rng, symbol, corruption_rate=0.01):
    if symbol == "FLAT":
        return [0.1, 0.1, 0.1, 0.1, 10, 0.0, 0.0]
    base_price = 50.0 if rng.random() < 0.3 else round(rng.normal(50, 5), 2)
    offsets = [0, rng.random(), -rng.random(), rng.normal(0, 0.3)]
    prices = [
        _maybe_corrupt(rng, round(base_price + offset, 2), corruption_rate)
        for offset in offsets
    ]
    volume = None if symbol == "NOVOL" else int(rng.integers(2**40))
    return [
        *prices,
        volume,
        _maybe_corrupt(rng, 0.25 * (rng.random() < 0.1), corruption_rate),
        0.0,
    ]


def _make_daily_bars(rng):
    bar_counts = {
        "HOT": 700,
        "CALM": 140,
        "hot": 20,
        "FLAT": 30,
        "NOVOL": 9,
        "A/B é": 25,
        "": 6,
    }
    rows = []
    for symbol, num_bars in (bar_counts | {"ONE": 1, "TWO": 2}).items():
        start = datetime(
            1968 if symbol == "CALM" else 2021, 12, 20, 2, tzinfo=timezone.utc
        )
        for _ in range(num_bars):
            days = int(rng.integers(3 * num_bars)) // 2 * (4 if symbol == "CALM" else 1)
            corruption_rate = 0.01 if symbol in bar_counts and symbol != "CALM" else 0
            rows.append(
                (
                    symbol,
                    start + timedelta(days),
                    *_values(rng, symbol, corruption_rate),
                )
            )
    return [(bar_id, *row) for bar_id, row in enumerate(rows, start=-5)]


def _make_bar_updates(rng, bars):
    restated_keys = [bar[1:3] for bar in bars[::9] if bar[1] != "FLAT"] * 2
    new_keys = [
        (s, SESSION_START + timedelta(day))
        for s in ("HOT", "NEW", "NOVOL")
        for day in range(5)
    ]
    rows = [
        (
            i,
            symbol,
            SESSION_START + timedelta(int(rng.integers(3))),
            ts,
            *_values(rng, symbol, 0.03),
        )
        for i, (symbol, ts) in enumerate(restated_keys + new_keys)
    ]
    return rows + rows[::7]


def _make_history_files():
    # Synthetic downloads, deliberately corrupted for testing.
    header = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
    timestamp = "2024-06-03 00:00:00"
    valid_line = f"{timestamp}-04:00,29.31,29.74,-29.23,29,390000,0.0,0.0"
    timestamps = ["2024-02-30 00:00:00-05:00", "2024-06-03", f"{timestamp}Z"]
    timestamps += [f"{timestamp}+25:00", f"{timestamp}+05:30"]
    timestamps += [
        "2024-06-03 24:00:00+00:00",
        "1899-12-31 23:59:59-00:00",
        f" {timestamp}-04:00",
    ]
    numbers = ["", "NaN", "1e3", " 1", "1.", ".5", "+1", "-0", "007.50"]
    numbers += ["١٢", '"1"', "1,000", "1\r"]
    volumes = ["", "-1", "1.0", "9" * 18, "9" * 19]
    lines = [
        header,
        valid_line,
        "",
        valid_line + "\r",
        valid_line + "\r\r",
        "\r",
        header,
        valid_line + ",",
        valid_line[:40],
    ]
    lines += [f"{text},1,1,1,1,1,0,0" for text in timestamps]
    lines += [f"{timestamp}-04:00,1,{text},1,1,1,0,0" for text in numbers]
    lines += [f"{timestamp}-04:00,1,1,1,1,{text},0,0" for text in volumes]
    bodies = [
        "\n".join(lines),
        f"{header}\r\n{valid_line}\r\n",
        None,
        "",
        "<html>\nNot found\n</html>",
    ]
    symbols = ["HOT", "A/B é", "", "007"]
    return [
        (i, symbols[i % 4], SESSION_START, body) for i, body in enumerate(bodies * 2)
    ]


def _make_trade_ticks(rng):
    rows = []
    for tick_id in range(900):
        symbol = LIVE_SYMBOLS[rng.integers(len(LIVE_SYMBOLS))]
        ts = SESSION_START + timedelta(
            int(rng.integers(3)) * 2, minutes=5 * int(rng.integers(48))
        )
        arrival_delay = timedelta(
            seconds=int(rng.choice([0, 0, 0, 1, 3600, 3601, 200_000]))
        )
        price = _maybe_corrupt(rng, round(rng.normal(50, 9), 1))
        price = {"FLAT": 0.1, "NOVOL": nan}.get(symbol, price)
        quantity = None if rng.random() < 0.1 else int(rng.integers(2**33))
        rows.append((tick_id, symbol, ts, ts + arrival_delay, price, quantity))
    return (
        rows + rows[::11] + [(-1, "HOT", SESSION_START, SESSION_START, 51.0, 3)] * 450
    )


def _make_polls(rng):
    log, bars = [], []
    for poll_id in range(420):
        symbol = "HOT" if poll_id % 2 else LIVE_SYMBOLS[rng.integers(len(LIVE_SYMBOLS))]
        minutes = 5 * int(rng.integers(17 if poll_id % 2 else 48))
        polled_at = SESSION_START + timedelta(minutes=minutes)
        error = [None, None, None, "", "timed out"][rng.integers(5)]
        log.append((poll_id, symbol, polled_at, error))
        for hour in range(minutes // 60 + 1 if error is None and poll_id % 10 else 0):
            ts = SESSION_START + timedelta(hours=hour)
            bars.append((poll_id, symbol, polled_at, ts, *_values(rng, symbol, 0.08)))
    return log[5:], bars + bars[::6]


def _make_saved_trees(rng):
    rows = [("FLAT", "main", 0, 1, -1, None, 7), ("ONE", "main", 3, 1, 0, 50.0, 2)]
    forests_by_symbol = {
        "HOT": "main baseline wide",
        "CALM": "main baseline",
        "hot": "baseline wide",
    }
    for symbol, forests in (
        forests_by_symbol | {"NEW": "main wide", "": "main", "ONE": "baseline"}
    ).items():
        for forest in forests.split():
            for tree_no in (0, 1, 2, 5, 9):
                sample = rng.normal(50, 6, (32, 4 if forest == "wide" else 1))
                for node_no, (feature, threshold, size) in build_reference_tree(
                    sample, rng
                ).items():
                    if threshold is not None and rng.random() < 0.1:
                        threshold = [None, 50.0, 50.0][rng.integers(3)]
                    is_missing = (
                        rng.random() < 0.1
                        and tree_no == 2
                        or (node_no, tree_no) == (1, 9)
                    )
                    if not (is_missing and symbol != "CALM"):
                        rows.append(
                            (symbol, forest, tree_no, node_no, feature, threshold, size)
                        )
    return rows


def _make_watchlist():
    symbols = [
        " hot ",
        "HOT",
        "Calm",
        "flat",
        "one",
        "novol",
        "new",
        "a/b é",
        "\tTWO",
        " ",
        None,
    ]
    lookbacks = [None, "2d", "5d", "max", "1D"]
    intervals = [None, "5m", "15m", "1d", "60 m", "60m"]
    return [(i, symbols[i % 11], lookbacks[i % 5], intervals[i % 6]) for i in range(90)]


def _make_events(rng):
    rows = [
        (i % 300, "view", _maybe_corrupt(rng, rng.exponential(50))) for i in range(600)
    ]
    return rows + [(1, "view", 33.0)] * 300 + [(2, None, 1e9)]


def _make_line_items(rng):
    return [
        (i % 7, _maybe_corrupt(rng, rng.lognormal(8, 2)), 0.05, nan) for i in range(900)
    ]


def _make_embeddings(rng):
    vectors = rng.normal(0, 1, (200, 64)).tolist() + [[9.0] * 64]
    invalid_vectors = [None, [], [0.5] * 63, [0.5] * 65] + [
        [0.5] * 63 + [x] for x in (None, nan, inf)
    ]
    return [
        (i, vector, None)
        for i, vector in enumerate(vectors + vectors[:3] + invalid_vectors)
    ]


def _make_faults(ids):
    reported_ids = [*ids[::3], *ids[::12], 10**12]
    return [
        (fault_id, row_id, [None, "mistyped"][fault_id % 2])
        for fault_id, row_id in enumerate(reported_ids)
    ]
