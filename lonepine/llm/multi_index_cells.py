"""Task-level kernels for the multi-index: cell assignment, score bounds and cell traversal.

A cell is a pair of codewords, one for each half (subvector) of a vector. A subvector within radius
r of its codeword c scores within q.c +/- |q| r against an anchor's subvector q, so summing the
bounds of both subvectors bounds every score in the cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lonepine.llm.arrays import offsets_of, ranges, run_offsets
from lonepine.llm.vectors import EXACT_IN_DOUBLES, TOO_HIGH, as_matrix, inner_products

CODES = ("first_code", "second_code")
RADII = ("first_radius", "second_radius")
KMEANS_ITERATIONS = 8

# Relative margin added to the bounds, well above any floating-point rounding error.
BOUND_TOLERANCE = 1e-9

# A scan updates its windows after this many rows. Each later batch is four times the previous one.
INITIAL_STRIDE = 32


@dataclass(frozen=True)
class Codebooks:
    """The codewords for the first and second subvectors."""

    words: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_codewords: int) -> Codebooks:
        """Run k-means on each subspace of a non-empty sample."""
        return cls(
            tuple(
                _fit_kmeans(subvec, num_codewords)
                for subvec in split_subvectors(sample)
            )
        )

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.words)

    def assign(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return the index of each subvector's nearest codeword and the distance to it."""
        columns = {}
        for subvec, codebook, code_col, radius_col in zip(
            split_subvectors(vectors), self.words, CODES, RADII
        ):
            columns[code_col] = _nearest_codewords(subvec, codebook)
            columns[radius_col] = np.linalg.norm(
                subvec - codebook[columns[code_col]], axis=1
            )
        return columns


def split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(float), 2, axis=-1)


def _nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ codebook.T - np.square(codebook).sum(axis=1) / 2, axis=1
    ).astype(np.int32)


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means with farthest-first initialization, since a single outlier inflates a radius."""
    seeds = [0]
    distances = np.full(len(points), np.inf)
    for _ in range(num_clusters - 1):
        distances = np.minimum(
            distances, np.square(points - points[seeds[-1]]).sum(axis=1)
        )
        seeds.append(distances.argmax())
    centroids = points[seeds]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_codewords(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return centroids


class Cells:
    """Cell offsets and score bounds for rows sorted by their codes.

    For pre-aggregated input, ``counts`` gives the number of rows that each row represents.
    ``offsets`` holds the start of each cell. Only the codewords in use are kept, each with its
    maximum radius over these rows.
    """

    def __init__(
        self, codebooks: Codebooks, rows: pa.Table, counts: np.ndarray | None = None
    ):
        codes = [rows[name].to_numpy() for name in CODES]
        boundaries = run_offsets(*codes)
        self.offsets = boundaries if counts is None else offsets_of(counts)[boundaries]
        self.codes, self._balls = [], []
        for codebook, row_codes, radius_col in zip(codebooks.words, codes, RADII):
            used_codes, local_codes = np.unique(row_codes, return_inverse=True)
            radii = np.zeros(len(used_codes))
            np.maximum.at(radii, local_codes, rows[radius_col].to_numpy())
            radii += BOUND_TOLERANCE * (
                radii + np.linalg.norm(codebook[used_codes], axis=1)
            )
            self.codes.append(local_codes[boundaries[:-1]])
            self._balls.append((codebook[used_codes], radii))

    def half_bounds(self, anchor: np.ndarray) -> list[np.ndarray]:
        """Return lower and upper bounds on each subvector's partial score, per codeword."""
        return [
            codebook @ subvec + np.outer([-1, 1], np.linalg.norm(subvec) * radii)
            for subvec, (codebook, radii) in zip(split_subvectors(anchor), self._balls)
        ]

    def bounds(self, anchor: np.ndarray) -> np.ndarray:
        """Return the lower and upper score bounds of each cell."""
        first, second = self.half_bounds(anchor)
        return first[:, self.codes[0]] + second[:, self.codes[1]]


def iter_sums_descending(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Yield every (first[i] + second[j], i, j) by descending sum (multi-sequence algorithm).

    The heap holds only the frontier, so stopping early avoids computing the remaining sums.
    """
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    neg_first = (-first[rows]).tolist()
    neg_second = (-second[columns]).tolist()
    frontier = [(neg_first[0] + neg_second[0], 0, 0)]
    while frontier:
        neg_sum, i, j = heappop(frontier)
        yield -neg_sum, rows[i], columns[j]
        if j + 1 < len(neg_second):
            heappush(frontier, (neg_first[i] + neg_second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(neg_first):
            heappush(frontier, (neg_first[i + 1] + neg_second[0], i + 1, 0))


class TopKWindows:
    """Tracks the top ``k`` rows in each of an anchor's score windows, breaking ties by smaller id.

    Once a window is full, its floor rises to its k-th best score, since no lower score can qualify.
    """

    def __init__(self, floors: Sequence[int], ceilings: Sequence[int], k: int):
        self.floors = list(floors)
        self.ceilings = list(ceilings)
        self._k = k
        self._scores = self._ids = np.empty(0, np.int64)
        self._members = np.empty((len(floors), 0), bool)

    def admit(self, lower: float, upper: float) -> bool:
        """Return whether the score range [lower, upper] overlaps any window."""
        bounds = zip(self.floors, self.ceilings)
        return any(upper >= floor and lower <= ceiling for floor, ceiling in bounds)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        in_range = (scores >= min(self.floors)) & (scores <= max(self.ceilings))
        scores = np.append(self._scores, scores[in_range])
        ids = np.append(self._ids, ids[in_range])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        floors, ceilings = np.array([self.floors, self.ceilings])[:, :, None]
        members = (scores >= floors) & (scores <= ceilings)
        members &= members.cumsum(axis=1) <= self._k
        min_scores = np.where(members, scores, TOO_HIGH).min(axis=1, initial=TOO_HIGH)
        self.floors = np.where(
            members.sum(axis=1) == self._k, min_scores, self.floors
        ).tolist()
        in_topk = members.any(axis=0)
        self._scores, self._ids, self._members = (
            scores[in_topk],
            ids[in_topk],
            members[:, in_topk],
        )

    def found(self) -> list[tuple[int, int, int]]:
        """Return (window, id, score) for every current top-k entry."""
        window_idx, idx = np.nonzero(self._members)
        return list(
            zip(
                window_idx.tolist(), self._ids[idx].tolist(), self._scores[idx].tolist()
            )
        )


class IndexBlock:
    """A single index block loaded into a task's memory."""

    def __init__(self, codebooks: Codebooks, rows: pa.Table):
        rows = rows.sort_by([(name, "ascending") for name in CODES])
        self._cells = Cells(codebooks, rows)
        offsets = self._cells.offsets.tolist()
        code_pairs = zip(*(codes.tolist() for codes in self._cells.codes))
        self._spans = dict(zip(code_pairs, zip(offsets, offsets[1:])))
        self._vectors = as_matrix(rows["vector"], codebooks.width)
        self._doubles = self._vectors.astype(float)
        self._longest = np.linalg.norm(self._doubles, axis=1).max()
        self._ids = rows["vec_id"].to_numpy()
        labels = pc.dictionary_encode(rows["label"].combine_chunks())
        self._labels = labels.indices.to_numpy()
        self._label_codes = {
            label: n for n, label in enumerate(labels.dictionary.to_pylist())
        }

    def fill(
        self,
        windows: TopKWindows,
        anchor: np.ndarray,
        anchor_id: int,
        label: str,
        same_label: bool,
    ) -> int:
        """Update ``windows`` with all eligible candidates and return the number of rows scored."""
        label_code = self._label_codes.get(label, -1)
        num_scored = 0
        for spans in self._strides(anchor, windows):
            starts, stops = np.array(spans).T
            rows = ranges(starts, stops - starts)
            ids = self._ids[rows]
            scores = self._scores(anchor, spans, rows)
            is_eligible = ((self._labels[rows] == label_code) == same_label) & (
                ids != anchor_id
            )
            windows.offer(scores[is_eligible], ids[is_eligible])
            num_scored += len(rows)
        return num_scored

    def _strides(
        self, anchor: np.ndarray, windows: TopKWindows
    ) -> Iterator[list[tuple[int, int]]]:
        """Yield batches of cell spans by descending upper bound until it is below every floor."""
        (first_low, first_high), (second_low, second_high) = self._cells.half_bounds(
            anchor
        )
        first_low = first_low.tolist()
        second_low = second_low.tolist()
        spans, num_pending, stride = [], 0, INITIAL_STRIDE
        for upper_bound, i, j in iter_sums_descending(first_high, second_high):
            if upper_bound < min(windows.floors):
                break
            span = self._spans.get((i, j))
            if span and windows.admit(first_low[i] + second_low[j], upper_bound):
                spans.append(span)
                num_pending += span[1] - span[0]
                if num_pending >= stride:
                    yield spans
                    spans, num_pending, stride = [], 0, 4 * num_pending
        if spans:
            yield spans

    def _scores(
        self, anchor: np.ndarray, spans: list[tuple[int, int]], rows: np.ndarray
    ) -> np.ndarray:
        anchor_f64 = anchor.astype(float)
        if np.linalg.norm(anchor_f64) * self._longest >= EXACT_IN_DOUBLES:
            return inner_products(anchor[None], self._vectors[rows])[0]
        return np.concatenate(
            [self._doubles[a:b] @ anchor_f64 for a, b in spans]
        ).astype(np.int64)
