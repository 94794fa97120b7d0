"""Means and covariances of many features, computed from Gram matrices of row batches.

Spark's aggregates need one column per feature pair, which fails to compile at a few dozen features.
This module uses one matrix product per group and batch instead. Each block is centred on its own
mean and merged pairwise (Chan, Golub and LeVeque, 1979), so large means cause no precision loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lonepine.operators.forest.model import row_indices_by_key
from lonepine.operators.forest.params import Features
from lonepine.session import shuffle_partitions

# A task flushes its buffered Gram matrices once their combined size reaches this limit.
HELD_BYTES = 64 << 20

SCATTER_FIELDS = "n bigint, means array<double>, lows array<double>, highs array<double>, gram array<double>"


@dataclass(frozen=True)
class ScatterStats:
    """Mergeable summary statistics. ``gram`` sums the outer products of the mean-centred points."""

    n: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    gram: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> ScatterStats:
        means = points.mean(axis=0)
        centred = points - means
        gram = (centred.T @ centred).ravel()
        return cls(len(points), means, points.min(axis=0), points.max(axis=0), gram)

    def __add__(self, other: ScatterStats) -> ScatterStats:
        n = self.n + other.n
        delta = other.means - self.means
        return ScatterStats(
            n,
            self.means + delta * (other.n / n),
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
            self.gram
            + other.gram
            + np.outer(delta, delta).ravel() * (self.n * other.n / n),
        )


ARRAY_FIELDS = [field.name for field in fields(ScatterStats)][1:]

# The group key as a tuple, the same key as single-row Arrow arrays, and partial group statistics.
PartialScatter = tuple[tuple, dict[str, pa.Array], ScatterStats]


def gram_covariances(
    rows: DataFrame, keys: Sequence[str], features: Features
) -> DataFrame:
    """Compute ``n``, ``means``, population ``deviations`` and row-major ``covariances`` per group.

    The input is scanned once. Partial matrices are then merged in two stages, so no single task
    receives every partial result of a group that spans all partitions.
    """
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(SCATTER_FIELDS)]
    )
    merge = partial(_merge_partials, schema=to_arrow_schema(schema))

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge(
            (
                group_key,
                key_arrays,
                ScatterStats.of(features.matrix(pa.table(batch.take(indices)))),
            )
            for batch in batches
            for group_key, key_arrays, indices in _iter_groups(batch, keys)
        )

    def combine_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge(
            (group_key, key_arrays, _read_scatter(batch, row))
            for batch in batches
            for group_key, key_arrays, indices in _iter_groups(batch, keys)
            for row in indices
        )

    partition_salt = F.spark_partition_id() % shuffle_partitions(rows.sparkSession)
    stats_df = rows.select(*keys, *features.columns).mapInArrow(
        compute_partials, schema
    )
    for salt in (partition_salt, F.lit(0)):
        grouped = stats_df.withColumn("_lane", salt).groupBy(*keys, "_lane")
        stats_df = grouped.applyInArrow(combine_partials, schema)

    def stddev(low: Column, index: Column) -> Column:
        variance = F.get("gram", index * (features.width + 1)) / F.col("n")
        return F.when(low < F.get("highs", index), F.sqrt(variance)).otherwise(0.0)

    return stats_df.select(
        *keys,
        "n",
        "means",
        F.transform("lows", stddev).alias("deviations"),
        F.transform("gram", lambda total: total / F.col("n")).alias("covariances"),
    )


def _iter_groups(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[tuple]:
    for group_key, indices in row_indices_by_key(pa.table(batch), keys).items():
        yield group_key, {key: batch[key].take(indices[:1]) for key in keys}, indices


def _read_scatter(batch: pa.RecordBatch, row: int) -> ScatterStats:
    return ScatterStats(
        batch["n"][row].as_py(),
        *(batch[name][row].values.to_numpy() for name in ARRAY_FIELDS),
    )


def _merge_partials(
    parts: Iterable[PartialScatter], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge partial statistics into one row per group, or more if the buffer is flushed early."""
    buffer = {}
    for group_key, key_arrays, stats in parts:
        if group_key in buffer:
            stats = buffer[group_key][1] + stats
        elif len(buffer) * stats.gram.nbytes >= HELD_BYTES:
            yield _to_record_batch(buffer.values()).cast(schema)
            buffer = {}
        buffer[group_key] = key_arrays, stats
    if buffer:
        yield _to_record_batch(buffer.values()).cast(schema)


def _to_record_batch(
    groups: Iterable[tuple[dict[str, pa.Array], ScatterStats]],
) -> pa.RecordBatch:
    group_keys, group_stats = zip(*groups)
    keys = {
        key: pa.concat_arrays([arrays[key] for arrays in group_keys])
        for key in group_keys[0]
    }
    values = {
        name: [getattr(stats, name) for stats in group_stats]
        for name in ("n", *ARRAY_FIELDS)
    }
    return pa.record_batch(keys | values)
