"""Integer vector utilities: quantization, exact inner products, and routing queries to blocks."""

from __future__ import annotations

import operator
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.values import is_finite
from lonepine.llm.arrays import flatten_list_array
from lonepine.llm.rows import store
from lonepine.operators.skew import skew_aware_join, spread

# Overflowing scores saturate at these bounds. The minimum long is the sentinel for a missing score.
TOO_LOW, TOO_HIGH = 1 - 2**63, 2**63 - 1
NO_SCORE = -(2**63)

# If the product of two vectors' norms is below the limit, no partial sum is rounded or overflows.
EXACT_IN_DOUBLES = 2.0**52
EXACT_IN_LONGS = 2.0**62


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null or not finite.

    Raises an error if all components of a vector are finite but one overflows a long once scaled.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error("A quantized component does not fit a long")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).when(
            F.forall(vector, is_finite), overflow_error
        )

    return F.transform(vector, quantize_component)


def materialize_valid_vectors(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add row ids and materialize the rows with no null id, vector, component or extra column."""
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), *extra_cols
    )
    # Adding row ids first also blocks filter pushdown, which would re-evaluate a computed vector.
    with_row_ids = typed.withColumn("row", F.monotonically_increasing_id())
    return store(
        with_row_ids.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    )


def checked_score(score_col: str) -> Column:
    """A score that is about to be returned; an error if its true value does not fit a long."""
    overflow_error = F.raise_error("An inner product in the result does not fit a long")
    return (
        F.when(F.abs(score_col) == TOO_HIGH, overflow_error)
        .otherwise(F.col(score_col))
        .alias(score_col)
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return one row per vector, truncated or zero-padded to ``width`` (default: the max length)."""
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the inner product of each left row with each right row in the fastest exact type."""
    doubles = left.astype(float), right.astype(float)
    norms = [np.linalg.norm(matrix, axis=1) for matrix in doubles]
    if norms[0].max(initial=0) * norms[1].max(initial=0) < EXACT_IN_DOUBLES:
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    scores = left @ right.T
    for row, column in np.argwhere(np.outer(*norms) >= EXACT_IN_LONGS):
        exact_score = sum(map(operator.mul, left[row].tolist(), right[column].tolist()))
        scores[row, column] = min(max(exact_score, TOO_LOW), TOO_HIGH)
    return scores


def visit_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    queries_per_tile: int,
) -> DataFrame:
    """Apply ``kernel`` to each ``block`` of vectors and the queries that list it in ``blocks``.

    A hot block's queries are salted across as many tiles as needed, and its vectors are replicated
    to each tile. Blocks that no query probes are not shuffled.
    """
    probes = queries.withColumn("block", F.explode("blocks")).drop("blocks")
    num_tiles = F.ceil(F.count("*") / queries_per_tile).alias("tiles")
    tile_counts = store(probes.groupBy("block").agg(num_tiles))
    hashed_tile = F.pmod(F.xxhash64("row"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))

    def group_by_tile(df: DataFrame, tile: Column):
        # Both sides may share lineage; fresh aliases avoid ambiguous column references.
        columns = [
            *(F.col(name).alias(name) for name in df.columns),
            tile.alias("tile"),
        ]
        tiled = skew_aware_join(df, tile_counts, ["block"]).select(*columns)
        return spread(tiled, ["block", "tile"]).groupBy("block", "tile")

    cogrouped = group_by_tile(probes, hashed_tile).cogroup(
        group_by_tile(vectors, all_tiles)
    )
    return cogrouped.applyInArrow(kernel, schema)
