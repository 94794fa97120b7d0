"""Task-level kernels for the Jaccard join: MinHash sketching, pruning and pair verification."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lonepine.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    flatten_list_array,
    list_array,
    list_array_to_matrix,
    offsets_of,
    segment_ids_from_lengths,
    ranges,
    matrix_to_list_array,
    run_offsets,
    mix64,
)
from lonepine.llm.classes import summarize_links
from lonepine.llm.rows import DOCUMENT_KEY
from lonepine.llm.text import Words, text_slices
from lonepine.llm.tiles import find_matching_pairs

# Each LSH band packs four 16-bit MinHash values, stored and compared as a single long.
VALUES_PER_BAND = 4
BANDS_PER_STEP = 8

SKETCH_SCHEMA = "struct<digest:binary,size:long,bands:array<long>>"
CANDIDATE_SCHEMA = "tile long, node long, copies long, id_key long, text_key long, partners array<long>"

# Optional tile columns. Pairs that share a value in either are skipped here and handled elsewhere.
EXEMPTION_COLUMNS = ("distinctive", "compared_in")


@dataclass(frozen=True)
class ShingleMatcher:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words. Texts are split on ASCII whitespace, and A-Z
    are lowercased. A shorter text yields a single shingle of all its words, so null, empty and
    blank texts are duplicates of each other. ``tolerance`` is both the LSH false negative rate for
    a pair at the threshold and the posterior probability below which a candidate is pruned.

    A task compares at most two chunks of a bucket at a time, each of up to ``texts_per_chunk``
    texts. Buckets larger than ``texts_per_crowd`` are filtered using rare shingles, which occur in
    at most ``rare_holders`` of the texts in such buckets. These three sizes do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7
    texts_per_chunk: int = 1024
    texts_per_crowd: int = 128
    rare_holders: int = 16

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """Number of bands needed to meet ``tolerance``, rounded up to a whole number of steps."""
        min_bands = math.log(self.tolerance) / math.log1p(
            -self.threshold**VALUES_PER_BAND
        )
        return BANDS_PER_STEP * math.ceil(min_bands / BANDS_PER_STEP)

    def fewest_matches(self, num_compared: int) -> int:
        """Return the minimum matches among ``num_compared`` hashes for a pair to survive pruning.

        Under a uniform prior, m matches give the similarity a Beta(m + 1, n - m + 1) posterior,
        whose mass above t is the chance of at most m successes in n + 1 trials of probability t.
        """
        trials, posterior = num_compared + 1, 0.0
        for matches in range(num_compared):
            posterior += math.exp(
                math.log(math.comb(trials, matches))
                + matches * math.log(self.threshold)
                + (trials - matches) * math.log1p(-self.threshold)
            )
            if posterior >= self.tolerance:
                return matches
        return num_compared

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the digest, size and MinHash bands of each text's shingle set."""
        sets = self._shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        starts = offsets_of(sizes)[:-1]
        low_bits = shingles.astype(np.uint32)
        high_bits = (shingles >> 32).astype(np.uint32)
        num_hashes = self.bands * VALUES_PER_BAND
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.empty((len(sets), num_hashes), np.uint16)
        permuted = np.empty_like(low_bits)
        for column, multiplier in enumerate(multipliers):
            np.multiply(low_bits, multiplier, out=permuted)
            permuted += high_bits
            signatures[:, column] = np.minimum.reduceat(permuted, starts)
        digests = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
        fields = [digests, sizes, matrix_to_list_array(signatures.view(np.int64))]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "bands"])

    def prune(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return the nodes of pairs that may reach the threshold, each with its later partners."""
        bands = list_array_to_matrix(tiles["bands"])
        band_idx = tiles["table"].to_numpy()
        sizes = tiles["size"].to_numpy()
        steps = [
            step.copy()
            for step in np.hsplit(bands.view(np.uint16), self.bands // BANDS_PER_STEP)
        ]
        cutoffs = [
            self.fewest_matches(n * steps[0].shape[1]) for n in range(1, len(steps) + 1)
        ]
        # Nulls become NaN, so they never compare equal.
        exemptions = [
            np.asarray(tiles[name])
            for name in EXEMPTION_COLUMNS
            if name in tiles.column_names
        ]

        def filter_candidates(
            left: np.ndarray, right: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            for values in exemptions:
                differs = values[left] != values[right]
                left, right = left[differs], right[differs]
            ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            left = left[ratio >= self.threshold]
            right = right[ratio >= self.threshold]
            matches = np.zeros(len(left), np.int64)
            for values, min_matches in zip(steps, cutoffs):
                matches += np.count_nonzero(values[left] == values[right], axis=1)
                keep_mask = matches >= min_matches
                left = left[keep_mask]
                right = right[keep_mask]
                matches = matches[keep_mask]
            # A pair collides in every matching band. Deduplicate by keeping only the first.
            is_first_band = (bands[left] == bands[right]).argmax(axis=1) == band_idx[
                left
            ]
            return left[is_first_band], right[is_first_band]

        left, right = find_matching_pairs(tiles, filter_candidates)
        degrees = np.bincount(left, minlength=len(tiles))
        partners = list_array(tiles["node"].to_numpy()[right], offsets_of(degrees))
        is_candidate = degrees + np.bincount(right, minlength=len(tiles)) > 0
        nodes = tiles.select(["tile", "node", "copies", *DOCUMENT_KEY])
        return nodes.append_column("partners", partners).filter(is_candidate)

    def verify(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Verify candidates by exact Jaccard similarity and summarize the confirmed links.

        The pruned ``tiles`` must include their texts and be sorted by node within each tile.
        """
        tile_offsets = run_offsets(tiles["tile"].to_numpy())
        links = []
        for start, stop in zip(tile_offsets, tile_offsets[1:]):
            tile = tiles[start:stop]
            partners, degrees = flatten_list_array(tile["partners"])
            pairs = np.stack(
                [
                    segment_ids_from_lengths(degrees),
                    np.searchsorted(tile["node"].to_numpy(), partners),
                ]
            )
            texts = tile["text"]
            sets = [
                s
                for chunk in text_slices(texts)
                for s in self._shingle_sets(texts[chunk])
            ]
            links.append(
                start + pairs[:, _jaccard_similarities(sets, *pairs) >= self.threshold]
            )
        return summarize_links(tiles, *np.hstack(links))

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle hashes as a list of longs."""
        sets = self._shingle_sets(texts)
        return list_array(
            np.concatenate(sets).view(np.int64), offsets_of([*map(len, sets)])
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words, width = Words.of(texts), self.shingle_words
        offsets = offsets_of(np.maximum(words.counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ranges(offsets[:-1], words.counts)] = words.hashes()
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for position in range(width):
            shingles *= GOLDEN_GAMMA
            shingles += padded[position : position + len(shingles)]
        shingles = mix64(shingles)
        sorted_hashes = (
            np.sort(shingles[a : b - width + 1]) for a, b in zip(offsets, offsets[1:])
        )
        return [np.delete(h, np.flatnonzero(h[1:] == h[:-1])) for h in sorted_hashes]


def _jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each set pair using bitmaps of shared elements."""
    sizes = np.array([len(elements) for elements in sets])
    _, element_idx, freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = freqs[element_idx] > 1
    bit = (np.cumsum(freqs > 1) - 1)[element_idx[is_shared]].astype(np.uint64)
    bitmaps = np.zeros((len(sets), int(bit.max(initial=0)) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps, (segment_ids_from_lengths(sizes)[is_shared], bit // 64), 1 << bit % 64
    )
    overlap = np.zeros(len(left), np.int64)
    for chunk in bounded_slices(np.full(len(left), bitmaps.shape[1]), 1 << 18):
        overlap[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return overlap / (sizes[left] + sizes[right] - overlap)
