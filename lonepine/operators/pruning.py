"""Runtime filters that turn a computed key list into a predicate pushed down to the scan.

A join reads every row before filtering, whereas predicate pushdown lets Spark skip partitions and
row groups. The key list's size is checked first, and a join is used only if it is too large to
inline in the plan. If the input has a date partition column, each timestamp bound is also applied
to that column to enable partition pruning.
"""

from __future__ import annotations

import operator
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.times import utc_date, utc_midnight
from lonepine.operators.skew import skew_aware_join
from lonepine.session import predicate_keys
from lonepine.sources.scratch import materialize
from lonepine.sources.tables import DATE_PARTITION_COLUMN

MAX_KEY_BYTES = 256

# Each distinct start time adds a predicate branch that may be evaluated for every row.
MOST_START_TIMES = 16

UNBOUNDED_START = -(2**63)

Key = str | int | None


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose string or integer ``key`` appears in ``keys_df``. Matching is null-safe."""
    collected = _collect_keys(keys_df, key)
    if collected is None:
        return skew_aware_join(rows, keys_df.select(key), [key], "left_semi")
    return rows.filter(null_safe_isin(key, collected[key].to_pylist()))


def filter_since(
    rows: DataFrame, starts: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Keep rows for each key in ``starts`` at or after its ``since``. Null means no lower bound."""
    since_micros = F.coalesce(F.unix_micros("since"), F.lit(UNBOUNDED_START))
    collected = _collect_keys(starts, key, since_micros.alias("since"))
    if collected is None:
        starts = materialize(starts)
        rows = rows.filter(
            _at_or_after_micros(
                rows, time_col, starts.agg(F.min(since_micros)).first()[0]
            )
        )
    else:
        start_times = sorted(set(collected["since"].to_pylist()))
        lower_bounds = start_times[:1] + start_times[1:][1 - MOST_START_TIMES :]
        rows = rows.filter(
            _key_start_predicate(rows, collected, key, time_col, lower_bounds)
        )
        if lower_bounds == start_times:
            return rows
    in_range = F.col("since").isNull() | (F.col(time_col) >= F.col("since"))
    return skew_aware_join(rows, starts, [key]).filter(in_range).select(*rows.columns)


def filter_date_range(
    rows: DataFrame, time_col: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep rows whose ``time_col`` is in an inclusive UTC date range. None leaves a bound open."""
    if first and last and last < first:
        raise ValueError(f"The period from {first} to {last} ends before it begins")
    if first:
        rows = rows.filter(_at_or_after(rows, time_col, utc_midnight(F.lit(first))))
    if last:
        rows = rows.filter(F.col(time_col) < utc_midnight(F.date_add(F.lit(last), 1)))
        if DATE_PARTITION_COLUMN in rows.columns:
            rows = rows.filter(F.col(DATE_PARTITION_COLUMN) <= last)
    return rows


def null_safe_isin(column: str, values: Iterable[Key]) -> Column:
    """Build a null-safe ``isin`` predicate, passing all values to the JVM in a single call."""
    values = set(values)
    literals = ", ".join(map(_sql_literal, sorted(values - {None})))
    escaped = column.replace("`", "``")
    predicate = F.expr(f"`{escaped}` IN ({literals})") if literals else F.lit(False)
    return predicate | F.col(column).isNull() if None in values else predicate


def _sql_literal(value: str | int) -> str:
    if not isinstance(value, str):
        return str(operator.index(value))
    is_safe = re.fullmatch(r"[\w .^=/-]*", value)
    return f"'{value}'" if is_safe else f"string(X'{value.encode().hex()}')"


def _collect_keys(df: DataFrame, key: str, *further: Column) -> pa.Table | None:
    """Collect keys to the driver. Return None if they exceed the predicate's count or size limit."""
    max_keys = predicate_keys(df.sparkSession)
    too_long = F.octet_length(F.col(key).cast("string")) > MAX_KEY_BYTES
    columns = (
        F.when(~too_long, F.col(key)).alias(key),
        too_long.alias("_too_long"),
        *further,
    )
    collected = df.select(*columns).limit(max_keys + 1).toArrow()
    return (
        None
        if len(collected) > max_keys or any(collected["_too_long"].to_pylist())
        else collected
    )


def _key_start_predicate(
    rows: DataFrame, starts: pa.Table, key: str, time_col: str, lower_bounds: list[int]
) -> Column:
    """Build a per-key time predicate, rounding each start down to the nearest lower bound.

    ``lower_bounds`` must be sorted in ascending order.
    """
    if not lower_bounds:
        return F.lit(False)
    keys_by_bound = defaultdict(list)
    for key_value, since in zip(starts[key].to_pylist(), starts["since"].to_pylist()):
        keys_by_bound[lower_bounds[bisect_right(lower_bounds, since) - 1]].append(
            key_value
        )
    predicates = (
        null_safe_isin(key, keys_by_bound[since])
        & _at_or_after_micros(rows, time_col, since)
        for since in lower_bounds
    )
    return _at_or_after_micros(rows, time_col, lower_bounds[0]) & reduce(
        operator.or_, predicates
    )


def _at_or_after_micros(rows: DataFrame, time_col: str, start_micros: int) -> Column:
    if start_micros in (UNBOUNDED_START, None):
        return F.lit(True)
    return _at_or_after(rows, time_col, F.timestamp_micros(F.lit(start_micros)))


def _at_or_after(rows: DataFrame, time_col: str, start_time: Column) -> Column:
    in_range = F.col(time_col) >= start_time
    if DATE_PARTITION_COLUMN in rows.columns:
        return in_range & (F.col(DATE_PARTITION_COLUMN) >= utc_date(start_time))
    return in_range
