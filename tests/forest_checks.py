"""Shared assertions for the output of jobs that train isolation forests."""

import math

import numpy as np

from tests.plain_forest import expected_path_lengths


def assert_path_lengths_near_expected(
    path_lengths, training_data, points, sample_size, standard=False
):
    expected = expected_path_lengths(training_data, points, sample_size, standard)
    assert np.mean(np.abs(np.asarray(path_lengths) - expected) <= 1.25) >= 0.99
    assert abs(np.mean(path_lengths) - expected.mean()) < 0.6


def min_max_scores(path_lengths):
    raw_scores = 2.0 ** -np.asarray(path_lengths)
    return (raw_scores - raw_scores.min()) / (np.ptp(raw_scores) or 1)


def assert_scaled_and_labelled(pdf):
    """Check the min-max scores and labels of rows that were normalized together."""
    np.testing.assert_allclose(
        pdf.anomaly_score, min_max_scores(pdf.avg_path_length), atol=1e-9
    )
    assert list(pdf.anomaly_label) == list(np.where(pdf.anomaly_score >= 0.5, -1, 1))


def assert_detection(pdf, features, sample_size):
    """Check the path lengths, scores and labels of one group scored by a forest trained on it."""
    assert_path_lengths_near_expected(
        pdf.avg_path_length, pdf[features], pdf[features], sample_size
    )
    assert_scaled_and_labelled(pdf)
    assert pdf.groupby(features).avg_path_length.nunique().eq(1).all()


def assert_tree_matches_sample(tree, sample):
    """Check that traversing the tree with the sample reproduces its nodes, sizes and leaves."""
    max_depth = math.ceil(math.log2(len(sample)))
    visited, stack = set(), [(1, sample)]
    while stack:
        node_id, rows = stack.pop()
        visited.add(node_id)
        feature, threshold, size = tree[node_id]
        assert size == len(rows)
        assert (threshold is None) == (
            size == 1 or node_id.bit_length() - 1 == max_depth
        )
        if threshold is not None:
            values = rows[:, feature]
            assert values.min() <= threshold <= values.max()
            children = enumerate(
                [rows[values < threshold], rows[values >= threshold]], start=2 * node_id
            )
            stack += [
                (child_id, child_rows)
                for child_id, child_rows in children
                if len(child_rows)
            ]
    assert visited == set(tree)
