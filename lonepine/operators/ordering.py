"""Order within groups, without ever sorting a crowded group in one task.

``order`` names ascending columns that together tell the rows of a group apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lonepine.functions.times import utc_day
from lonepine.operators.skew import (
    NUM_SHARDS,
    WEIGHT,
    skew_aware_join,
    find_skewed_groups,
    split_skewed,
    tally,
    union_all,
)
from lonepine.session import rows_per_task
from lonepine.sources.scratch import materialize

DAY_BLOCK = "_day_block"

Numbering = Callable[[DataFrame, Sequence[str], Sequence[str], str], DataFrame]


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, with all columns."""
    return _pick_row_per_group(rows, keys, order, F.max_by)


def earliest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with all columns."""
    return _pick_row_per_group(rows, keys, order, F.min_by)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group."""
    return union_all(
        number_rows(part, keys, order, name)
        for part, number_rows in _split_by_group_size(rows, keys)
    )


def first_n_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in column ``name``."""
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        ranked = rows.withColumn(name, _row_number(keys, order))
    else:
        ranked = add_row_numbers(rows, keys, order, name)
    return ranked.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def aggregate_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column,
    *agg_exprs: Column,
) -> DataFrame:
    """Return ``run_no`` and ``agg_exprs`` for each run of consecutive rows matching ``condition``."""
    parts = []
    for part, number_rows in _split_by_group_size(rows, keys):
        matching = number_rows(part, keys, order, "_among_all").filter(condition)
        matching = number_rows(matching, keys, order, "_among_members")
        run_id = (F.col("_among_all") - F.col("_among_members")).alias("_run")
        runs = matching.groupBy(*keys, run_id).agg(*agg_exprs)
        numbered = number_rows(runs, keys, ["_run"], "run_no")
        parts.append(numbered.select(*keys, "run_no", *runs.columns[len(keys) + 1 :]))
    return union_all(parts)


def repartition_by_day_blocks(rows: DataFrame, time_col: str) -> DataFrame | None:
    """Repartition into balanced blocks of consecutive UTC days, with the block ID in ``DAY_BLOCK``.

    Return None if the input is empty or a day is skewed, which ``repartitionByRange`` would not
    detect.
    """
    spark = rows.sparkSession
    with_day = rows.withColumn("_day", utc_day(time_col))
    day_counts = tally(with_day, ["_day"])
    total_rows, max_day_rows = day_counts.agg(F.sum(WEIGHT), F.max(WEIGHT)).first()
    if not total_rows or max_day_rows > rows_per_task(spark):
        return None
    num_partitions = max(
        math.ceil(total_rows / rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    # There is only one row per day, so this unpartitioned window and the joined table stay small.
    preceding_rows = F.sum(WEIGHT).over(Window.orderBy("_day")) - F.col(WEIGHT)
    blocks = day_counts.select(
        "_day",
        (preceding_rows / total_rows * num_partitions).cast("int").alias(DAY_BLOCK),
    )
    return (
        skew_aware_join(with_day, blocks, ["_day"])
        .drop("_day")
        .repartitionById(num_partitions, DAY_BLOCK)
    )


def _split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, Numbering]]:
    skewed_groups = find_skewed_groups(rows, keys)
    non_skewed_df, skewed_df = split_skewed(rows, keys, skewed_groups)
    yield non_skewed_df, _number_in_window
    if skewed_df is not None:
        # An explicit partition count stops AQE from coalescing partitions that compress well.
        num_partitions = skewed_groups.agg(F.sum(NUM_SHARDS)).first()[0]
        yield skewed_df, partial(_number_in_blocks, blocks=num_partitions)


def _row_number(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def _number_in_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    return rows.withColumn(name, _row_number(keys, order).cast("long"))


def _number_in_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, blocks: int
) -> DataFrame:
    """Number rows within range partitions, offset by the group's row count in earlier partitions."""
    indexed = materialize(
        rows.repartitionByRange(blocks, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = indexed.groupBy(*keys, "_block").agg(
        F.count("*").alias("rows"), F.max("_place").alias("last_place")
    )
    last_row_number = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = block_stats.select(
        *keys, "_block", (last_row_number - F.col("last_place")).alias("_shift")
    )
    with_offsets = skew_aware_join(indexed, offsets, [*keys, "_block"])
    return with_offsets.select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias(name)
    )


def _pick_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    selected = rows.groupBy(*keys).agg(agg_func(values, F.struct(*order)).alias("_row"))
    return selected.select(*keys, "_row.*")
