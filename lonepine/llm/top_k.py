"""Exact top-k inner-product search by distributed histogram selection.

Queries are scored against candidate blocks in tiles, and tasks emit only score histograms. The
first pass scores every pair and aggregates a histogram per query, using log-scale bins so that no
score bounds are needed. Each following pass splits the bin containing the k-th score into
equal-width bins until it holds a single value, which a final pass uses as the filter threshold.
Later passes scan only the blocks that had a score in or above the query's current range.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lonepine.llm.arrays import ranges, run_offsets
from lonepine.llm.rows import store
from lonepine.llm.vectors import (
    NO_SCORE,
    as_matrix,
    checked_score,
    inner_products,
    materialize_valid_vectors,
    visit_blocks,
)
from lonepine.sources.scratch import materialize_in_parent_scope, scratch_scope

SCORES_PER_STEP = 1 << 19
NO_BIN = -(2**31)

# Maps a batch of queries and their scores to a bin per score. Must be non-decreasing in the score.
Binning = Callable[[pa.Table, np.ndarray], np.ndarray]


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vectors_per_block: int = 8192,
    bin_bits: int = 10,
) -> DataFrame:
    """Return each query's ``k`` candidates with the highest inner product, or all if fewer.

    Both inputs have ``vec_id`` and an integer array ``vector``. The result has query_id, rank
    (1-based), vec_id and score, with ties broken by the smaller id. A query never matches its own
    id. Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded.
    Duplicate rows are treated as separate queries and candidates. Scores are exact for vectors of
    any length; overflow is an error only if a score that belongs in the result does not fit a long.
    """
    if k < 1 or not 1 <= bin_bits <= 30:
        raise ValueError("k must be at least 1, and bin_bits from 1 to 30")
    with scratch_scope():
        valid_candidates = materialize_valid_vectors(candidates)
        num_blocks = max(1, math.ceil(valid_candidates.count() / vectors_per_block))
        block = F.pmod(F.xxhash64("row"), F.lit(num_blocks)).cast("int").alias("block")
        search = _TopKSearch(
            valid_candidates.select("vec_id", "vector", block), k, vectors_per_block
        )

        all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
        pending, converged = (
            materialize_valid_vectors(queries).withColumn("blocks", all_blocks),
            [],
        )
        while not (converged and pending.isEmpty()):
            binning = (
                partial(_equal_width_bins, bits=bin_bits)
                if converged
                else _log_scale_bins
            )
            narrowed = store(search.narrow(pending, binning))
            converged.append(narrowed.filter("low = high"))
            pending = narrowed.filter("low < high")

        rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        top_matches = (
            search.reaching(reduce(DataFrame.union, converged))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", checked_score("score"))
        )
        return materialize_in_parent_scope(store(top_matches))


def _log_scale_bins(_: pa.Table, scores: np.ndarray) -> np.ndarray:
    """Bin scores by their leading float32 bits, giving 16 bins per power of two."""
    magnitude = np.abs(scores.astype(np.float32)).view(np.int32) >> 19
    return np.where(
        scores == NO_SCORE, NO_BIN, np.where(scores < 0, -magnitude, magnitude)
    )


def _equal_width_bins(asked: pa.Table, scores: np.ndarray, bits: int) -> np.ndarray:
    """Assign equal-width bins from each query's ``low`` to its ``high``, plus an overflow bin."""
    low, high = (asked[bound].to_numpy()[:, None] for bound in ("low", "high"))
    shift = [
        [max(0, width.bit_length() - bits)] for width in (high - low).ravel().tolist()
    ]
    bins = (np.clip(scores, low, high) - low) >> shift
    return np.where(scores < low, NO_BIN, np.where(scores > high, 1 << bits, bins))


@dataclass
class _TopKSearch:
    """Search passes over the candidates (``offered``), limited to each query's ``blocks``."""

    offered: DataFrame
    k: int
    queries_per_tile: int

    def narrow(self, queries: DataFrame, binning: Binning) -> DataFrame:
        """Set ``low`` and ``high`` to the bounds of the k-th score's bin (the lowest bin if none)."""
        k = self.k

        def build_histogram(
            asked: pa.Table, block: pa.Table, scores: np.ndarray
        ) -> list[np.ndarray]:
            bins = binning(asked, scores)
            # Prune bins with k higher scores in this tile; they cannot hold the global k-th score.
            kth = max(0, bins.shape[1] - k)
            mask = bins >= np.maximum(np.partition(bins, kth)[:, [kth]], NO_BIN + 1)
            row = asked["row"].to_numpy()[np.nonzero(mask)[0]]
            order = np.lexsort((scores[mask], row))
            row = row[order]
            bins = bins[mask][order]
            scores = scores[mask][order]
            runs = run_offsets(row, bins)
            first, last = runs[:-1], runs[1:] - 1
            block_ids = np.full(len(first), block["block"][0].as_py())
            return [
                row[first],
                bins[first],
                np.diff(runs),
                scores[first],
                scores[last],
                block_ids,
            ]

        bin_window = Window.partitionBy("row").orderBy(F.desc("bin"))
        score_bounds = (
            self._over_tiles(
                queries,
                build_histogram,
                ["row", "bin", "count", "low", "high", "block"],
            )
            .withColumn("place", F.rank().over(bin_window))
            .filter(F.col("place") <= k)
            .groupBy("row", "bin")
            .agg(
                F.sum("count").alias("count"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.collect_list(F.col("block").cast("int")).alias("blocks"),
            )
            .withColumn("above", F.sum("count").over(bin_window) - F.col("count"))
            .filter(F.col("above") < k)
            .groupBy("row")
            .agg(
                F.min("low").alias("low"),
                F.min("high").alias("high"),
                F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"),
            )
        )
        return queries.select("row", "vec_id", "vector").join(score_bounds, "row")

    def reaching(self, queries: DataFrame) -> DataFrame:
        """Return matches scoring above ``low``, plus each tile's k smallest ids tied at ``low``."""
        k = self.k

        def select_matches(
            asked: pa.Table, block: pa.Table, scores: np.ndarray
        ) -> list[np.ndarray]:
            threshold = asked["low"].to_numpy()[:, None]
            ties = np.argwhere(scores == threshold)
            ties = ties[ranges(0, np.bincount(ties[:, 0])) < k]
            query_idx, match_idx = np.vstack([np.argwhere(scores > threshold), ties]).T
            row = asked["row"].to_numpy()[query_idx]
            query_id = asked["vec_id"].to_numpy()[query_idx]
            return [
                row,
                query_id,
                block["vec_id"].to_numpy()[match_idx],
                scores[query_idx, match_idx],
            ]

        return self._over_tiles(
            queries, select_matches, ["row", "query_id", "vec_id", "score"]
        )

    def _over_tiles(
        self, queries: DataFrame, reducer: Callable, names: list[str]
    ) -> DataFrame:
        """Score every tile, with candidates in id order, and return the columns from ``reducer``."""

        def score_tile(asked: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by("vec_id")
            results = [np.empty((len(names), 0), np.int64)]
            ids = block["vec_id"].to_numpy()
            candidates = as_matrix(block["vector"])
            batch_size = 1 + SCORES_PER_STEP // max(256, len(ids))
            for start in range(0, len(asked) if len(ids) else 0, batch_size):
                batch = asked[start : start + batch_size]
                scores = inner_products(
                    as_matrix(batch["vector"], candidates.shape[1]), candidates
                )
                scores[batch["vec_id"].to_numpy()[:, None] == ids] = NO_SCORE
                results.append(np.stack(reducer(batch, block, scores)))
            return pa.table(list(np.hstack(results)), names)

        schema = ", ".join(f"{name} long" for name in names)
        return visit_blocks(
            queries, self.offered, score_tile, schema, self.queries_per_tile
        )
