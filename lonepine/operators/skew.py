"""Skew-aware joins and grouped operations.

Operations that need a whole group in one task first call :func:`find_skewed_groups` to detect
oversized groups. Only those incur the cost of sharding; the rest are processed directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType, TimestampType

from lonepine.operators.stream_join import join_bucketed, with_salt
from lonepine.session import broadcast_bytes, rows_per_task, shuffle_partitions
from lonepine.sources.scratch import materialize, stored_bytes

WEIGHT = "weight"
SHARD = "_shard"
NUM_SHARDS = "_shards"
SLOT = "_slot"

# Maximum number of keys to hold in driver memory for broadcasting.
SHORT_LIST = 10_000

# Joins hash skewed keys into this many slots, which caps the lookup table at 8 MB of integers.
SLOTS = 1 << 20

# Files below this size cannot hold many distinct keys, regardless of compression ratio.
ALWAYS_BROADCAST_BYTES = 64 << 10

# Column types that are cheap to hash, used to distribute a hot key's rows across its shards.
SCALAR_TYPES = (NumericType, StringType, TimestampType)

TableFunction = Callable[[pa.Table], pa.Table]


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def tally(
    rows: DataFrame, columns: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Group by ``columns`` and materialize the result, with each row count as ``weight``."""
    return materialize(
        rows.groupBy(*columns).agg(F.sum(row_weight(weight)).alias(WEIGHT))
    )


def row_weight(weight: str | None) -> Column:
    """Return the ``weight`` column, or a literal 1 for unweighted rows."""
    return F.col(weight) if weight else F.lit(1).cast("long")


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame | None:
    """Return the groups that exceed the per-task row limit, or None if there are none.

    The ``NUM_SHARDS`` column holds the number of shards each group needs.
    """
    return materialize_small_table(_filter_skewed(_shard_counts(rows, keys, limit)))


def skewed_groups_from_sizes(
    sizes: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame | None:
    """Like :func:`find_skewed_groups`, but using row counts per key from :func:`tally`."""
    num_shards = F.ceil(
        F.col(WEIGHT) / (limit or rows_per_task(sizes.sparkSession))
    ).cast("int")
    return materialize_small_table(
        _filter_skewed(sizes.select(*keys, num_shards.alias(NUM_SHARDS)))
    )


def get_group_count_and_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, DataFrame | None]:
    """Return the group count (capped at ``SHORT_LIST + 1``) and skewed groups from one count."""
    counts = _shard_counts(rows, keys)
    largest = counts.orderBy(F.desc(NUM_SHARDS)).limit(SHORT_LIST + 1).toArrow()
    skewed_groups = largest.filter(largest[NUM_SHARDS].to_numpy() > 1)
    return len(largest), _localize_or_materialize(skewed_groups, _filter_skewed(counts))


def get_all_and_skewed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return all groups (None if too large to broadcast) and the skewed groups from one count.

    Pass a :func:`tally` of the keys as ``sizes`` to avoid scanning ``rows``.
    """
    counts = materialize(_shard_counts(rows, keys, limit) if sizes is None else sizes)
    skewed_groups = (
        materialize_small_table(_filter_skewed(counts))
        if sizes is None
        else skewed_groups_from_sizes(counts, keys, limit)
    )
    return counts if keys and _fits_broadcast(counts) else None, skewed_groups


def materialize_small_table(df: DataFrame) -> DataFrame | None:
    """Materialize a lookup table that is expected to be small. Return None if it is empty."""
    return _localize_or_materialize(df.limit(SHORT_LIST + 1).toArrow(), df)


def split_skewed(
    rows: DataFrame, keys: Sequence[str], skewed_groups: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary groups, and those of ``crowded`` groups if there are any."""
    if skewed_groups is None:
        return rows, None
    if not keys:
        return rows.limit(0), rows
    return skew_aware_join(rows, skewed_groups, keys, "left_anti"), skew_aware_join(
        rows, skewed_groups, keys, "left_semi"
    )


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of ``rows`` to ``lookup_df``, which should have only a few rows per key.

    The lookup table is materialized and sized first. It is broadcast if small; otherwise it is
    shuffled and the skewed keys of ``rows`` are salted. Without join keys it must be a single row.
    """
    if not keys:
        lookup_row = lookup_df.select(F.struct("*")).scalar()
        return rows.withColumn("_only", lookup_row).select("*", "_only.*").drop("_only")
    if lookup_df.isLocal():
        return _null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return _null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    if rows.isStreaming:
        return join_bucketed(
            with_salt(rows, scalar_columns(rows)), [lookup_df], keys, how
        )
    skewed_slots = _find_skewed_slots(rows, keys)
    if skewed_slots is None:
        return _null_safe_join(rows, lookup_df.hint("merge"), keys, how)
    slot = _slot(rows, keys)
    rows, lookup_df = (
        df.join(F.broadcast(skewed_slots), slot == F.col(SLOT), "left").drop(SLOT)
        for df in (rows, lookup_df)
    )
    rows, lookup_df = _assign_shard(rows, scalar_columns(rows)), _explode_shards(
        lookup_df
    )
    return _null_safe_join(rows, lookup_df.hint("merge"), [*keys, SHARD], how).drop(
        SHARD
    )


def scalar_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, SCALAR_TYPES)
    ]


def shard(
    rows: DataFrame,
    keys: Sequence[str],
    skewed_groups: DataFrame | None,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``SHARD``: 0 in ordinary groups, and spread over the pieces of ``crowded`` ones."""
    if skewed_groups is None:
        return rows.withColumn(SHARD, F.lit(0))
    return _assign_shard(
        skew_aware_join(rows, skewed_groups, keys, "left"), salt_columns
    )


def replicate_per_shard(
    df: DataFrame, keys: Sequence[str], skewed_groups: DataFrame | None
) -> DataFrame:
    """Replicate each row once per ``SHARD`` of its group, to match the output of :func:`shard`."""
    if skewed_groups is None:
        return df.withColumn(SHARD, F.lit(0))
    return _explode_shards(skew_aware_join(df, skewed_groups, keys, "left"))


def spread(rows: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small, compute-heavy partitions."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: TableFunction,
    fields: StructType | str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group of ``keys`` and ``within``, returning ``keys`` and ``fields``.

    The caller must ensure that each group fits in one task.
    """
    result_schema = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    schema = StructType([*(rows.schema[key] for key in keys), *result_schema])
    arrow_schema = to_arrow_schema(schema)

    def apply_with_keys(group: pa.Table) -> pa.Table:
        result = func(group)
        key_columns = [pa.repeat(group[key][0], result.num_rows) for key in keys]
        return pa.table([*key_columns, *result.columns], names=arrow_schema.names).cast(
            arrow_schema
        )

    group_by = [*keys, *within] or [F.lit(0).alias("_whole")]
    return (
        spread(rows, group_by).groupBy(*group_by).applyInArrow(apply_with_keys, schema)
    )


def _localize_or_materialize(start: pa.Table, df: DataFrame) -> DataFrame | None:
    if len(start) > SHORT_LIST:
        return materialize(df)
    return df.sparkSession.createDataFrame(start, df.schema) if len(start) else None


def _shard_counts(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    num_shards = F.ceil(
        F.count("*") / (limit or rows_per_task(rows.sparkSession))
    ).cast("int")
    return rows.groupBy(*keys).agg(num_shards.alias(NUM_SHARDS))


def _filter_skewed(shard_counts: DataFrame) -> DataFrame:
    return shard_counts.where(F.col(NUM_SHARDS) > 1)


def _slot(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join key to a slot, casting first so both sides agree if their key types differ."""
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    return F.pmod(F.xxhash64(*cast_keys), F.lit(SLOTS)).cast("int")


def _find_skewed_slots(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash slots that contain skewed keys, with the maximum ``NUM_SHARDS`` per slot."""
    by_slot = _filter_skewed(_shard_counts(rows, keys)).groupBy(
        _slot(rows, keys).alias(SLOT)
    )
    return materialize_small_table(by_slot.agg(F.max(NUM_SHARDS).alias(NUM_SHARDS)))


def _assign_shard(rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    # Hashing the partition ID spreads exact duplicates across shards. Unlike a random salt, it
    # does not depend on row order, so a retried task assigns each row to the same shard.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *salt_columns), F.coalesce(NUM_SHARDS, F.lit(1))
    )
    return rows.withColumn(SHARD, salt).drop(NUM_SHARDS)


def _explode_shards(df: DataFrame) -> DataFrame:
    shard_ids = F.explode(F.sequence(F.lit(0), F.coalesce(NUM_SHARDS, F.lit(1)) - 1))
    return df.withColumn(SHARD, shard_ids).drop(NUM_SHARDS)


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast.

    Size on disk can be far below size in memory, so the latter is estimated for all but tiny files.
    """
    limit = broadcast_bytes(df.sparkSession)
    disk_bytes = stored_bytes(df)
    if disk_bytes > limit:
        return False
    # Use a row's string length as a proxy for its binary size; both grow with strings and arrays.
    row_bytes = 8 * len(df.columns) + F.octet_length(F.struct("*").cast("string"))
    return (
        disk_bytes < ALWAYS_BROADCAST_BYTES
        or (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit
    )


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
