"""Naive reference implementation of isolation trees, used to validate the library's results."""

import math
from random import Random

import numpy as np


def path_length_adjustment(size, standard=False):
    if size < 2:
        return 0.0
    if standard and size == 2:
        return 1.0
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def build_reference_tree(sample, rng, standard=False):
    """Build a tree as a dictionary mapping node number to (feature, threshold, size)."""
    tree, stack = {}, [(1, sample)]
    first_node_at_max_depth = 2 ** math.ceil(math.log2(len(sample)))
    while stack:
        node_no, rows = stack.pop()
        non_constant_features = np.flatnonzero(np.ptp(rows, axis=0))
        candidates = non_constant_features if standard else np.arange(rows.shape[1])
        tree[node_no] = (-1, None, len(rows))
        if len(rows) > 1 and node_no < first_node_at_max_depth and len(candidates):
            feature = int(candidates[rng.integers(len(candidates))])
            column = rows[:, feature]
            threshold = rng.uniform(column.min(), column.max())
            tree[node_no] = (feature, threshold, len(rows))
            children = enumerate(
                [rows[column < threshold], rows[column >= threshold]], start=2 * node_no
            )
            stack += [
                (child_no, subset) for child_no, subset in children if len(subset)
            ]
    return tree


def reference_path_length(tree, point, standard=False):
    node_no = 1
    while (node := tree.get(node_no, (-1, None, 0)))[1] is not None:
        node_no = 2 * node_no + int(point[node[0]] >= node[1])
    return node_no.bit_length() - 1 + path_length_adjustment(node[2], standard)


def reference_mean_path_lengths(trees, points, standard=False):
    distinct, inverse = np.unique(_to_matrix(points), axis=0, return_inverse=True)
    means = [
        np.mean([reference_path_length(t, p, standard) for t in trees])
        for p in distinct.tolist()
    ]
    return np.array(means)[inverse]


def expected_path_lengths(training, points, sample_size, standard=False, trees=800):
    """Estimate each point's expected path length by Monte Carlo simulation."""
    training = _to_matrix(training).tolist()
    rng = Random(7)
    distinct, inverse = np.unique(_to_matrix(points), axis=0, return_inverse=True)
    points, totals = distinct.tolist(), [0.0] * len(distinct)
    size = min(sample_size, len(training))
    features = range(len(points[0]))

    def accumulate_path_lengths(rows, point_indices, depth):
        candidates = (
            [f for f in features if len({r[f] for r in rows}) > 1]
            if standard
            else features
        )
        if len(rows) < 2 or 2**depth >= size or not candidates or not point_indices:
            length = depth + path_length_adjustment(len(rows), standard)
            for i in point_indices:
                totals[i] += length
            return
        f = rng.choice(candidates)
        column = [row[f] for row in rows]
        threshold = rng.uniform(min(column), max(column))
        for is_left in (True, False):
            child_indices = [
                i for i in point_indices if (points[i][f] < threshold) == is_left
            ]
            accumulate_path_lengths(
                [row for row in rows if (row[f] < threshold) == is_left],
                child_indices,
                depth + 1,
            )

    for _ in range(trees):
        accumulate_path_lengths(rng.sample(training, size), range(len(points)), 0)
    return np.array(totals)[inverse] / trees


def trees_from_nodes(nodes):
    """Convert a pandas DataFrame of one forest's nodes to trees, ordered by tree number."""
    trees = {}
    for node in nodes.sort_values("tree_no").itertuples():
        threshold = None if math.isnan(node.threshold) else node.threshold
        feature = getattr(node, "feature_no", 0)
        trees.setdefault(node.tree_no, {})[node.node_no] = (
            feature,
            threshold,
            node.node_size,
        )
    return list(trees.values())


def _to_matrix(points):
    return np.asarray(points, dtype=float).reshape(len(points), -1)
