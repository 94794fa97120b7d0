"""Scoring strategies: broadcast, partition lookup, bucketed join and cogroup.

Each takes the input rows, one :class:`ScoringPass` per set of forests, and the output schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lonepine.operators.forest.model import (
    SHELF,
    Forests,
    Unpacker,
    row_indices_by_key,
    unpack_trees,
)
from lonepine.operators.forest.shelves import reader_for
from lonepine.operators.forest.walk import Forest
from lonepine.operators.skew import (
    SHARD,
    find_skewed_groups,
    scalar_columns,
    replicate_per_shard,
    shard,
    spread,
    union_all,
)
from lonepine.operators.stream_join import SALT, join_bucketed, with_salt


class ScoringPass(NamedTuple):
    """A set of forests and a function that appends output columns using each group's forest."""

    forests: Forests
    append: Callable[[pa.Table, Iterable[tuple[Forest | None, np.ndarray]]], pa.Table]


def in_place(
    rows: DataFrame, passes: Sequence[ScoringPass], schema: StructType, limit: int
) -> DataFrame:
    """Score with broadcast forests, up to ``limit`` rows at a time, without a shuffle."""
    keys = passes[0].forests.keys
    appenders = [append for _, append in passes]
    models = [(forests.broadcast, forests.standard) for forests, _ in passes]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_forest(model_idx: int, key: tuple) -> Forest | None:
            nodes, standard = models[model_idx]
            return Forest(nodes.value[key], standard) if key in nodes.value else None

        for table in map(pa.table, _slice_batches(batches, limit)):
            groups = row_indices_by_key(table, keys).items()
            for model_idx, append in enumerate(appenders):
                table = append(
                    table,
                    [(get_forest(model_idx, key), indices) for key, indices in groups],
                )
            yield from table.to_batches()

    return rows.mapInArrow(score_batches, schema)


def score_by_lookup(
    rows: DataFrame, passes: Sequence[ScoringPass], schema: StructType, limit: int
) -> DataFrame:
    """Group rows by forest partition and score them, loading forests the worker has not cached.

    Spark never scans or shuffles the forests, so a batch's cost depends only on its own groups.
    """
    input_columns = rows.columns
    appenders = [append for _, append in passes]
    partitioned = [forests.shelved() for forests, _ in passes]
    locations = {
        f"_place_{n}": forests.place() for n, forests in enumerate(partitioned)
    }
    partition_ids = {
        f"_shelf_{n}": F.col(location)[SHELF] for n, location in enumerate(locations)
    }
    steps = list(zip(locations, map(reader_for, partitioned), appenders))
    result_schema = to_arrow_schema(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Combine small batches to amortize the cost of building each forest's in-memory layout.
        for chunk in map(pa.Table.from_batches, _chunk_batches(batches, limit)):
            table = chunk.select(input_columns)
            for location, reader, append in steps:
                table = append(
                    table, reader.groups(table, chunk[location].combine_chunks())
                )
            yield from table.cast(result_schema).to_batches()

    with_locations = rows.withColumns(locations).withColumns(partition_ids)
    first_forests = passes[0].forests
    if not first_forests.keys:
        return with_locations.mapInArrow(score_partition, schema)
    if rows.isStreaming:
        salted = with_salt(
            with_locations, _salt_columns(rows, first_forests)
        ).withColumnRenamed(SALT, SHARD)
    else:
        skewed_groups = find_skewed_groups(with_locations, [*partition_ids], limit)
        salted = shard(
            with_locations,
            [*partition_ids],
            skewed_groups,
            _salt_columns(rows, first_forests),
        )
    group_keys = [*partition_ids, SHARD]
    return (
        spread(salted, group_keys)
        .groupBy(*group_keys)
        .applyInArrow(score_partition, schema)
    )


def score_by_bucketed_join(
    rows: DataFrame, passes: Sequence[ScoringPass], schema: StructType, limit: int
) -> DataFrame:
    """Score a salted stream by joining it to forests replicated per salt and bucketed once.

    Rows are serialized in chunks of up to ``limit`` to avoid duplicating a forest for every row.
    """
    first_forests = passes[0].forests
    appenders = [append for _, append in passes]
    standard_flags = [forests.standard for forests, _ in passes]
    input_columns = rows.columns
    row_schema = to_arrow_schema(rows.schema)
    result_schema = to_arrow_schema(schema)
    salted = with_salt(rows, _salt_columns(rows, first_forests))
    group_keys = [*first_forests.keys, SALT]
    chunk_schema = (
        salted.select(*group_keys).schema.toNullable().add("_parcel", "binary")
    )
    chunk_arrow_schema = to_arrow_schema(chunk_schema)

    def serialize_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        payload = (
            pa.concat_batches(chunk).select(input_columns).serialize().to_pybytes()
        )
        return (
            chunk[0][:1]
            .select(group_keys)
            .append_column("_parcel", [payload])
            .cast(chunk_arrow_schema)
        )

    def serialize_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(serialize_chunk, _chunk_batches(batches, limit))

    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, *packed_forests in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            table = pa.table(
                pa.ipc.read_record_batch(pa.py_buffer(chunk.as_py()), row_schema)
            )
            for trees, append, is_standard in zip(
                packed_forests, appenders, standard_flags
            ):
                forest = (
                    Forest(unpack_trees(trees.values), is_standard)
                    if trees.is_valid
                    else None
                )
                table = append(table, [(forest, np.arange(table.num_rows))])
            yield from table.cast(result_schema).to_batches()

    def aggregate_trees(model_idx: int, forests: Forests) -> DataFrame:
        trees = F.collect_list("nodes").alias(f"_trees_{model_idx}")
        return (
            forests.trees()
            .groupBy(*first_forests.keys)
            .agg(trees)
            .where(f"size(_trees_{model_idx}) > 0")
        )

    chunks = salted.groupBy(*group_keys).applyInArrow(serialize_group, chunk_schema)
    forest_tables = [
        aggregate_trees(model_idx, forests)
        for model_idx, (forests, _) in enumerate(passes)
    ]
    joined = join_bucketed(chunks, forest_tables, first_forests.keys, "left")
    return joined.drop(*first_forests.keys).mapInArrow(score_chunks, schema)


def score_by_cogroup(
    rows: DataFrame,
    passes: Sequence[ScoringPass],
    schema: StructType,
    payloads: Sequence[tuple[DataFrame, Unpacker]],
    skewed_groups: DataFrame | None,
) -> DataFrame:
    """Score rows by cogrouping them with their forests, splitting ``skewed_groups`` into shards."""
    keys = passes[0].forests.keys
    appenders = [append for _, append in passes]
    model_dfs, unpackers = zip(*payloads)
    standard_flags = [forests.standard for forests, _ in passes]
    arrow_schema = to_arrow_schema(schema)

    def score_shard(table: pa.Table, models: pa.Table) -> pa.Table:
        if table.num_rows == 0:
            return arrow_schema.empty_table()
        table = table.drop_columns(SHARD)
        for model_idx, (unpack, append) in enumerate(zip(unpackers, appenders)):
            payload = (
                models.filter(pc.equal(models["_model"], model_idx))
                if len(models)
                else models
            )
            nodes = unpack(payload, table)
            forest = None if nodes is None else Forest(nodes, standard_flags[model_idx])
            table = append(table, [(forest, np.arange(table.num_rows))])
        return table.cast(arrow_schema)

    models = union_all(
        df.withColumn("_model", F.lit(n)) for n, df in enumerate(model_dfs)
    )
    if skewed_groups is not None:
        # Repartition first, or the one task holding a hot key's forest would write every replica.
        models = spread(models, models.columns)
    models = replicate_per_shard(models, keys, skewed_groups)
    # Both sides often share lineage, so re-alias the columns to avoid ambiguous references.
    models = models.select(*(F.col(name).alias(name) for name in models.columns))
    group_keys = [*keys, SHARD]
    shards = shard(rows, keys, skewed_groups, _salt_columns(rows, passes[0].forests))
    shards = spread(shards, group_keys).groupBy(*group_keys)
    return shards.cogroup(spread(models, group_keys).groupBy(*group_keys)).applyInArrow(
        score_shard, schema
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, limit)
        for batch in batches
        for start in range(0, len(batch), limit)
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield lists of record batches that total at most ``limit`` rows each."""
    chunk = []
    for batch in _slice_batches(batches, limit):
        if sum(map(len, chunk)) + len(batch) > limit:
            yield chunk
            chunk = []
        chunk.append(batch)
    yield chunk


def _salt_columns(rows: DataFrame, forests: Forests) -> list[str]:
    """Return the columns that are hashed to salt a group's rows."""
    return [*scalar_columns(rows), *forests.features.columns]
