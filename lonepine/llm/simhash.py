"""SimHash fingerprints (Charikar, 2002) and block-table Hamming search (Manku et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.llm.classes import LINK_SUMMARY_SCHEMA, assign_clusters, summarize_links
from lonepine.llm.rows import nest_input_row, release, store
from lonepine.llm.text import Words, make_text_udf
from lonepine.llm.tiles import (
    BUCKET_KEY,
    TILE_KEY,
    assign_tiles,
    map_groups,
    find_matching_pairs,
    compute_bucket_sizes,
)
from lonepine.sources.scratch import materialize_in_parent_scope, scratch_scope

FINGERPRINT_BITS = 64
MAX_WEIGHTED_WORD_LENGTH = 12

_BIT_SIGNS_BY_BYTE = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def fingerprint(text: Column | str) -> Column:
    """Return the 64-bit SimHash of the full text as a long, or 0 for null, empty or blank text.

    Each distinct word's hash casts a weighted vote on every bit. The weight grows with the word's
    log frequency and length, which downweights stop words without needing corpus statistics.
    """
    return make_text_udf(_compute_fingerprints, "long")(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes = words.hashes()
    text_idx, word_idx, counts = words.tally(hashes)
    # Integer-valued weights sum exactly, so a text's fingerprint does not depend on its batch.
    weights = np.frexp(counts)[1] * np.minimum(
        words.lengths[word_idx], float(MAX_WEIGHTED_WORD_LENGTH)
    )
    votes = [
        np.bincount(256 * text_idx + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ _BIT_SIGNS_BY_BYTE
        for byte in hashes[word_idx].view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(np.packbits(np.hstack(votes) > 0, bitorder="little").view(np.int64))


@dataclass(frozen=True)
class HammingSearch:
    """Finds all pairs of fingerprints with a Hamming distance of at most ``radius``.

    The bits are split into ``radius + key_blocks`` blocks, so such a pair matches on at least
    ``key_blocks`` whole blocks. Each combination of key blocks defines a table, in which only
    entries with equal keys are compared. More key blocks give more tables with smaller buckets.
    """

    radius: int = 3
    key_blocks: int = 3
    fingerprints_per_chunk: int = 1024

    def __post_init__(self):
        if (
            self.radius < 0
            or not 1 <= self.key_blocks <= FINGERPRINT_BITS - self.radius
        ):
            raise ValueError(
                f"Need a radius of 0 or more, a key block, and {FINGERPRINT_BITS} blocks at most"
            )

    def pairs(self, df: DataFrame) -> DataFrame:
        """Return one (low, high, distance) row per pair of distinct fingerprints within the radius."""
        find_pairs = partial(
            _find_pairs_within_radius, masks=self._masks(), radius=self.radius
        )

        def list_pairs(tiles: pa.RecordBatch) -> pa.RecordBatch:
            low, high = np.sort(
                tiles["node"].to_numpy()[np.stack(find_pairs(tiles))], axis=0
            )
            return pa.record_batch({"low": low, "high": high})

        matches = map_groups(
            self._tiles(_distinct_fingerprints(df)),
            TILE_KEY,
            "chunk",
            list_pairs,
            "low long, high long",
        )
        return matches.withColumn(
            "distance", F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
        )

    def classes(self, df: DataFrame) -> DataFrame:
        """Cluster (doc_id, fingerprint) rows. ``n_links`` counts the other rows within the radius.

        ``class_id`` is the smallest ID in the connected component. Null fingerprints get nulls.
        """
        find_pairs = partial(
            _find_pairs_within_radius, masks=self._masks(), radius=self.radius
        )

        def summarize_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
            return summarize_links(tiles, *find_pairs(tiles))

        with scratch_scope():
            nodes = _distinct_fingerprints(df)
            # Avoid broadcast joins: nodes, buckets and clusters all grow with the corpus.
            tiles = self._tiles(nodes).join(
                nodes.select("node", "copies").hint("merge"), "node"
            )
            links = map_groups(
                tiles, TILE_KEY, "chunk", summarize_tiles, LINK_SUMMARY_SCHEMA
            )
            clusters = assign_clusters(nodes.hint("merge"), links)
            clusters = materialize_in_parent_scope(
                store(clusters.select("node", "class_id", "n_links"))
            )
        members = nest_input_row(df, F.col("fingerprint").alias("node"))
        members = members.join(clusters.hint("merge"), "node", "left")
        return release(members, class_id=F.col("class_id"), n_links=F.col("n_links"))

    def _masks(self) -> np.ndarray:
        """Return the bitmask that selects each table's key blocks."""
        num_blocks = self.radius + self.key_blocks
        boundaries = [
            1 << FINGERPRINT_BITS * block // num_blocks
            for block in range(num_blocks + 1)
        ]
        block_masks = [high - low for low, high in pairwise(boundaries)]
        masks = [
            sum(key_masks) for key_masks in combinations(block_masks, self.key_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64)

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        keys = F.array(
            *(F.col("node").bitwiseAND(mask) for mask in self._masks().tolist())
        )
        members = nodes.select(
            F.posexplode(keys).alias(*BUCKET_KEY), "node"
        ).withColumns(
            {"load": F.lit(1 / self.fingerprints_per_chunk), "settled": F.lit(False)}
        )
        return assign_tiles(members, compute_bucket_sizes(members).hint("merge"))


def _find_pairs_within_radius(
    tiles: pa.RecordBatch, masks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs within ``radius``, emitting each only from the first table it collides in."""
    fingerprints = tiles["node"].to_numpy()
    table_ids = tiles["table"].to_numpy()

    def filter_candidates(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        diff_bits = fingerprints[left] ^ fingerprints[right]
        match_idx = np.flatnonzero(
            np.bitwise_count(diff_bits.view(np.uint64)) <= radius
        )
        first_table = (diff_bits[match_idx, None] & masks == 0).argmax(axis=1)
        match_idx = match_idx[first_table == table_ids[left[match_idx]]]
        return left[match_idx], right[match_idx]

    return find_matching_pairs(tiles, filter_candidates)


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    """Deduplicate fingerprints and count their occurrences, so no bucket contains duplicates."""
    by_fingerprint = df.filter("fingerprint IS NOT NULL").groupBy(
        F.col("fingerprint").alias("node")
    )
    return store(
        by_fingerprint.agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
    )
