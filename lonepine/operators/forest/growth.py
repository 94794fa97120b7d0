"""Vectorized kernel that grows all of a task's trees together, one level at a time.

Node 1 is the root and node j has children 2j and 2j + 1. A node's random choices depend only on
the tree's seed and the node number, so any task can grow any subtree deterministically.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NODE_FIELDS = (
    "tree_no int, node_no bigint, feature_no int, threshold double, node_size bigint"
)
NODE_COLUMNS = ("tree_no", "node_no", "feature_no", "threshold", "node_size")


def height_limit(sample_size: int) -> int:
    """Return ceil(log2(sample_size)). Rows not isolated by this depth are unlikely anomalies."""
    return (sample_size - 1).bit_length()


def choose_feature(
    seeds: np.ndarray, node_no: np.ndarray, num_choices: np.ndarray | int
) -> np.ndarray:
    return (uniform(seeds, 2 * node_no) * num_choices).astype(np.int32)


def choose_threshold(
    seeds: np.ndarray, node_no: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    fraction = uniform(seeds, 2 * node_no + 1)
    return np.clip(low * (1 - fraction) + high * fraction, low, high)


def grow(
    samples: np.ndarray,
    seeds: np.ndarray,
    levels: int,
    standard: bool = False,
    root: int = 1,
    copies: np.ndarray | None = None,
) -> pa.Table:
    """Grow ``levels`` levels below node ``root`` and return all non-empty nodes.

    ``samples`` has shape (trees, rows, features) and ``seeds`` has one entry per tree. ``copies``
    holds optional frequency weights for each tree's rows. Leaves have feature -1 and a null
    threshold.
    """
    num_trees, sample_size, width = samples.shape
    use_sorted = width == 1 and copies is None
    rows = (
        _SortedSamples(samples) if use_sorted else _MultiFeatureSamples(samples, copies)
    )
    tree_no = np.arange(num_trees, dtype=np.int32)
    node_no = np.full(num_trees, root, dtype=np.int64)
    size = (
        np.full(num_trees, sample_size, dtype=np.int64)
        if copies is None
        else copies.sum(axis=1)
    )
    nodes_by_level = []
    for _ in range(levels):
        seed = seeds[tree_no]
        if width == 1:
            feature = np.zeros(len(size), np.int32)
        elif standard:
            bounds = (
                rows.spans(np.full(len(size), feature)) for feature in range(width)
            )
            nonconstant_cumsum = np.cumsum([low < high for low, high in bounds], axis=0)
            feature_rank = choose_feature(seed, node_no, nonconstant_cumsum[-1])
            feature = np.argmax(nonconstant_cumsum > feature_rank, axis=0).astype(
                np.int32
            )
        else:
            feature = choose_feature(seed, node_no, width)
        low, high = rows.spans(feature)
        is_split = low < high if standard else size > 1
        threshold = choose_threshold(seed, node_no, low, high)
        nodes_by_level.append(
            (tree_no, node_no, np.where(is_split, feature, -1), threshold, size)
        )
        children, size = rows.descend(is_split, threshold)
        tree_no = tree_no[children >> 1]
        node_no = 2 * node_no[children >> 1] + (children & 1)
    nodes_by_level.append(
        (tree_no, node_no, np.full(len(size), -1, np.int32), np.zeros(len(size)), size)
    )

    tree_no, node_no, feature, threshold, size = (
        np.concatenate(part) for part in zip(*nodes_by_level)
    )
    threshold = pa.array(threshold, mask=feature < 0)
    return pa.table([tree_no, node_no, feature, threshold, size], names=NODE_COLUMNS)


class _MultiFeatureSamples:
    """Sampled rows and their node assignments at the current level."""

    def __init__(self, samples: np.ndarray, copies: np.ndarray | None):
        num_trees, sample_size, width = samples.shape
        self._copies = None if copies is None else copies.ravel()
        self._numbers = samples.ravel()
        self._row_start = np.arange(num_trees * sample_size) * width
        self._node = np.repeat(np.arange(num_trees), sample_size)
        self._values = None

    def spans(self, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum of each node's selected ``feature``."""
        self._values = self._numbers[self._row_start + feature[self._node]]
        low = np.full(len(feature), np.inf)
        high = np.full(len(feature), -np.inf)
        np.minimum.at(low, self._node, self._values)
        np.maximum.at(high, self._node, self._values)
        return low, high

    def descend(
        self, is_split: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split on the feature last passed to :meth:`spans`; return non-empty children and sizes.

        A child is encoded as twice its parent's index in the level, plus one for a right child.
        """
        active_rows = np.flatnonzero(is_split[self._node])
        child = (2 * self._node + (self._values >= threshold[self._node]))[active_rows]
        if self._copies is not None:
            self._copies = self._copies[active_rows]
        sizes = np.bincount(child, self._copies, minlength=2 * len(is_split)).astype(
            np.int64
        )
        self._row_start, self._node = (
            self._row_start[active_rows],
            (np.cumsum(sizes > 0) - 1)[child],
        )
        children = np.flatnonzero(sizes)
        return children, sizes[children]


class _SortedSamples:
    """Single-feature samples, where each node is a contiguous slice of its tree's sorted sample."""

    def __init__(self, samples: np.ndarray):
        num_trees, sample_size, _ = samples.shape
        # NumPy orders complex numbers lexicographically, so they act as (tree, value) search keys.
        self._keys = (
            np.arange(num_trees)[:, None] + 1j * np.sort(samples[:, :, 0])
        ).ravel()
        self._start = np.arange(num_trees) * sample_size
        self._size = np.full(num_trees, sample_size)

    def spans(self, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._keys.imag[self._start],
            self._keys.imag[self._start + self._size - 1],
        )

    def descend(
        self, is_split: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parents = np.flatnonzero(is_split)
        start = self._start[parents]
        size = self._size[parents]
        split_idx = np.searchsorted(
            self._keys, self._keys.real[start] + 1j * threshold[parents]
        )
        sizes = np.column_stack([split_idx - start, start + size - split_idx]).ravel()
        nonempty = np.flatnonzero(sizes)
        self._start, self._size = (
            np.column_stack([start, split_idx]).ravel()[nonempty],
            sizes[nonempty],
        )
        return 2 * parents[nonempty >> 1] + (nonempty & 1), self._size


def random_bits(seeds: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Return the output of the SplitMix64 generator at position ``counter``."""
    bits = seeds.astype(np.uint64) + counter.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def uniform(seeds: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Return :func:`random_bits` scaled to a double in [0, 1)."""
    return (random_bits(seeds, counter) >> np.uint64(11)) / float(1 << 53)
