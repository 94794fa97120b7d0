"""NumPy kernel for vectorized traversal of one group's forest over a batch of rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Euler's constant, to the ten decimal places used in the published path-length formula.
EULER_GAMMA = 0.5772156649

# Number of (row, tree) pairs traversed at a time, small enough to fit in the CPU cache.
TRAVERSAL_BLOCK_SIZE = 32_768


def leaf_correction(node_size: np.ndarray, standard: bool = False) -> np.ndarray:
    """Return the expected extra path length needed to isolate one of ``node_size`` rows."""
    n = np.maximum(node_size, 2.0)
    correction = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    if standard:
        correction[node_size == 2] = 1
    return correction * (node_size > 1)


class Forest:
    """A node table flattened into arrays for traversal: roots first, then each split's children.

    Missing nodes are treated as leaves of size 0, so incomplete trees can still be traversed.
    """

    def __init__(self, nodes: pa.Table, standard: bool = False):
        self.nodes = nodes
        self.tree_numbers = np.sort(pc.unique(nodes["tree_no"]))
        self.trees = len(self.tree_numbers)
        tree_idx = pc.index_in(nodes["tree_no"], pa.array(self.tree_numbers)).to_numpy()
        node_no = nodes["node_no"].to_numpy()
        threshold = nodes["threshold"].to_numpy()
        node_bits = int(node_no.max()).bit_length() + 1
        node_keys = tree_idx.astype(np.int64) << node_bits | node_no
        key_order = np.argsort(node_keys, kind="stable")
        splits = key_order[np.flatnonzero(~np.isnan(threshold)[key_order])]

        left_keys = node_keys[splits] + node_no[splits]
        root_keys = np.arange(self.trees) << node_bits | 1
        expected_keys = np.concatenate(
            [root_keys, np.column_stack([left_keys, left_keys + 1]).ravel()]
        )
        row_idx = key_order[
            np.searchsorted(node_keys[key_order], expected_keys, "right") - 1
        ]
        missing = np.flatnonzero(node_keys[row_idx] != expected_keys)
        self.node_no = expected_keys & ((1 << node_bits) - 1)
        self.threshold = threshold[row_idx]
        node_size = nodes["node_size"].to_numpy()[row_idx]
        self.threshold[missing], node_size[missing] = np.nan, 0

        first_child = np.zeros(len(node_keys), np.int64)
        first_child[splits] = self.trees + 2 * np.arange(len(splits))
        internal = np.flatnonzero(~np.isnan(self.threshold))
        self.next = np.arange(len(row_idx))
        self.feature = np.zeros(len(row_idx), np.int64)
        self.next[internal] = first_child[row_idx[internal]]
        self.feature[internal] = nodes["feature_no"].to_numpy()[row_idx[internal]]

        self.depth = np.frexp(self.node_no)[1] - 1
        self.path_length = self.depth + leaf_correction(node_size, standard)
        self.typical_path = float(
            leaf_correction(node_size[: self.trees], standard).max()
        )
        # Path lengths are summed in fixed point, at the precision that 64 bits allow. This makes
        # the sum order-independent, so rows that reach equivalent leaves get identical scores.
        self.unit = 2.0 ** -min(42, 55 - self.trees.bit_length())
        self._units = np.rint(self.path_length / self.unit).astype(np.int64)
        self._changes = None
        self._steps = {}

    def leaves(
        self, points: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return each point's leaf index in each tree from ``start`` to ``stop`` (exclusive)."""
        node_idx = np.tile(np.arange(self.trees)[start:stop], (len(points), 1))
        values = points.ravel()
        row_offsets = np.arange(len(points))[:, None] * points.shape[1]
        for _ in range(self.depth.max()):
            node_idx = self.next[node_idx] + (
                values[row_offsets + self.feature[node_idx]] >= self.threshold[node_idx]
            )
        return node_idx

    def mean_path(self, points: np.ndarray) -> np.ndarray:
        """Return each point's path length, averaged over all trees."""
        return self._total_units(points, 0, self.trees) * self.unit / self.trees

    def mean_paths(self, points: np.ndarray, tree_counts: Sequence[int]) -> np.ndarray:
        """Return each point's mean path length over the first k trees, for ascending counts k."""
        if tree_counts[-1] > self.trees:
            raise ValueError(
                f"a forest of {self.trees} trees has no first {tree_counts[-1]}"
            )
        tree_ranges = zip([0, *tree_counts], tree_counts)
        totals = np.cumsum(
            [self._total_units(points, *bounds) for bounds in tree_ranges], axis=0
        )
        return totals.T * self.unit / tree_counts

    def credits(self, points: np.ndarray) -> np.ndarray:
        """Return how much the splits on each feature reduce each point's mean path length."""
        blocks = np.array_split(
            points, 1 + len(points) * self.trees // TRAVERSAL_BLOCK_SIZE
        )
        return (
            np.concatenate([self._summed_credits(block) for block in blocks])
            / self.trees
        )

    def steps(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return single-feature trees as a step function: breakpoints and fixed-point path sums."""
        if (start, stop) not in self._steps:
            self._changes = self._changes or self._path_changes()
            tree_idx, breakpoints, deltas = self._changes
            selected = np.flatnonzero((tree_idx >= start) & (tree_idx < stop))
            breakpoints = breakpoints[selected]
            totals = np.cumsum(deltas[selected])
            last_occurrences = np.flatnonzero(
                breakpoints != np.append(breakpoints[1:], np.inf)
            )
            self._steps[start, stop] = (
                breakpoints[last_occurrences],
                totals[last_occurrences],
            )
        return self._steps[start, stop]

    def _summed_credits(self, points: np.ndarray) -> np.ndarray:
        """Sum the parent-to-child drops in expected ``path_length`` by point and split feature."""
        node_idx = np.tile(np.arange(self.trees), (len(points), 1))
        values = points.ravel()
        totals = np.zeros(points.size)
        row_offsets = np.arange(len(points))[:, None] * points.shape[1]
        for _ in range(self.depth.max()):
            value_idx = row_offsets + self.feature[node_idx]
            parent_idx = node_idx
            node_idx = self.next[node_idx] + (
                values[value_idx] >= self.threshold[node_idx]
            )
            reduction = self.path_length[parent_idx] - self.path_length[node_idx]
            totals += np.bincount(value_idx.ravel(), reduction.ravel(), points.size)
        return totals.reshape(points.shape)

    def _total_units(self, points: np.ndarray, start: int, stop: int) -> np.ndarray:
        if points.shape[1] == 1:
            breakpoints, totals = self.steps(start, stop)
            return totals[np.searchsorted(breakpoints, points[:, 0], "right") - 1]
        blocks = np.array_split(
            points, 1 + len(points) * (stop - start) // TRAVERSAL_BLOCK_SIZE
        )
        return np.concatenate(
            [self._units[self.leaves(b, start, stop)].sum(1) for b in blocks]
        )

    def _path_changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tree index, value and path-length delta of each breakpoint, sorted by value."""
        node_idx = tree_idx = np.arange(self.trees)
        low = np.full(self.trees, -np.inf)
        high = np.full(self.trees, np.inf)
        level_trees = [tree_idx]
        level_breakpoints = [low]
        level_nodes = []
        while len(internal := np.flatnonzero(self.next[node_idx] != node_idx)):
            node_idx = node_idx[internal]
            tree_idx = tree_idx[internal]
            low = low[internal]
            high = high[internal]
            threshold = np.minimum(np.maximum(self.threshold[node_idx], low), high)
            level_trees = [*level_trees, tree_idx]
            level_breakpoints = [*level_breakpoints, threshold]
            level_nodes = [*level_nodes, node_idx]
            node_idx = np.concatenate([self.next[node_idx], self.next[node_idx] + 1])
            tree_idx = np.tile(tree_idx, 2)
            low = np.concatenate([low, threshold])
            high = np.concatenate([threshold, high])

        # Crossing a threshold moves from the left subtree's last leaf to the right subtree's first.
        first_leaf = self._units.copy()
        last_leaf = self._units.copy()
        level_deltas = []
        for node_idx in reversed(level_nodes):
            left = self.next[node_idx]
            first_leaf[node_idx], last_leaf[node_idx] = (
                first_leaf[left],
                last_leaf[left + 1],
            )
            level_deltas.insert(0, first_leaf[left + 1] - last_leaf[left])
        level_deltas.insert(0, first_leaf[: self.trees])
        tree_idx, breakpoints, deltas = map(
            np.concatenate, (level_trees, level_breakpoints, level_deltas)
        )
        order = np.argsort(breakpoints)
        return tree_idx[order], breakpoints[order], deltas[order]
