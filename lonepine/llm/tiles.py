"""Pairwise comparison of hash bucket members within tasks, using tiles of bounded size.

A bucket is identified by a hash ``table`` and a ``key``. Large buckets are split into chunks, and
each pair of chunks forms a tile that can be processed independently. Candidate pairs are only
materialized as arrays inside the task that processes the tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.llm.arrays import (
    bounded_slices,
    segment_ids_from_lengths,
    ranges,
    release_memory,
    run_offsets,
)
from lonepine.llm.rows import store
from lonepine.session import shuffle_partitions

BUCKET_KEY = ["table", "key"]
TILE_KEY = [*BUCKET_KEY, "low_chunk", "high_chunk"]
PAIRS_PER_STEP = 1 << 16
ROWS_PER_STEP = 1 << 11

PairFilter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def compute_bucket_sizes(members: DataFrame) -> DataFrame:
    """Return member and chunk counts for the buckets that have pairs to compare.

    ``members`` has table, key, node, ``load`` (the fraction of a chunk that the node fills) and
    ``settled``. Settled members go in separate chunks and are not compared with each other.
    """

    def count_chunks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))

    buckets = members.groupBy(*BUCKET_KEY).agg(
        F.count("*").alias("members"),
        count_chunks(~F.col("settled")).alias("open_chunks"),
        count_chunks(F.col("settled")).alias("settled_chunks"),
    )
    # Materialize first: AQE only splits a skewed join if neither side is a direct aggregate output.
    return store(buckets.filter("members > 1 AND open_chunks > 0"))


def assign_tiles(
    members: DataFrame,
    buckets: DataFrame,
    across_chunks: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``node`` and tile; only same-chunk tiles if ``across_chunks`` is false."""
    settled = F.col("settled")
    node_hash = F.xxhash64("node", "table")
    open_chunks = F.col("open_chunks")
    chunk = F.when(settled, open_chunks + F.pmod(node_hash, "settled_chunks"))
    num_paired_chunks = open_chunks + F.when(settled, 0).otherwise(
        F.col("settled_chunks")
    )
    other_chunk = (
        F.explode(F.sequence(F.lit(0), num_paired_chunks - 1))
        if across_chunks
        else F.col("chunk")
    )
    return (
        members.join(buckets, BUCKET_KEY)
        .withColumn("chunk", chunk.otherwise(F.pmod(node_hash, open_chunks)))
        .withColumn("other", other_chunk)
        .withColumn("low_chunk", F.least("chunk", "other"))
        .withColumn("high_chunk", F.greatest("chunk", "other"))
        .select(*TILE_KEY, "chunk", "node", *keep)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to sorted batches of complete groups, batching small groups together."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            for group_slice in bounded_slices(np.diff(starts), ROWS_PER_STEP):
                yield kernel(
                    batch[starts[group_slice.start] : starts[group_slice.stop]]
                )
            pending = [batch[starts[-1] :]]
        yield from map(kernel, pending)
        release_memory()

    partitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys, sort_col).mapInArrow(
        process_partition, schema
    )


def find_matching_pairs(
    tiles: pa.RecordBatch, keep: PairFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in ``tiles`` that pass ``keep``, sorted by left index."""
    tile_keys = [tiles[key].to_numpy() for key in TILE_KEY]
    tile_runs = run_offsets(*tile_keys)
    chunk_runs = run_offsets(*tile_keys, tiles["chunk"].to_numpy())
    tile_end, chunk_end = (
        np.repeat(runs[1:], np.diff(runs)) for runs in (tile_runs, chunk_runs)
    )
    is_same_chunk = tiles["low_chunk"].to_numpy() == tiles["high_chunk"].to_numpy()
    first_candidate = np.where(is_same_chunk, np.arange(len(tiles)) + 1, chunk_end)
    pair_counts = tile_end - first_candidate
    matches = [
        keep(
            segment_ids_from_lengths(pair_counts[rows]) + rows.start,
            ranges(first_candidate[rows], pair_counts[rows]),
        )
        for rows in bounded_slices(pair_counts, PAIRS_PER_STEP)
    ]
    left, right = map(np.concatenate, zip(*matches))
    return left, right
