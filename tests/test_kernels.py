"""Unit tests for the NumPy tree-building and traversal kernels and the sampler, without Spark."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lonepine.operators.forest.growth import NODE_COLUMNS, grow, height_limit
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.training import ForestTrainer
from lonepine.operators.forest.walk import Forest, leaf_correction
from tests.forest_checks import assert_tree_matches_sample
from tests.plain_forest import (
    expected_path_lengths,
    reference_mean_path_lengths,
    trees_from_nodes,
)

X = Features(("x",))

numbers = st.one_of(st.sampled_from([0.0, 1.0, 2.5]), st.floats(-1e308, 1e308))
shapes = st.tuples(st.integers(1, 4), st.integers(1, 40), st.integers(1, 3))
samples = arrays(np.float64, shapes, elements=numbers)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

# Built by hand from the samples {1, 6, 7, 20} and {6, 6, 6, 20}. Tree 1 omits its empty node 4.
EXAMPLE_NODES = [
    (0, 1, 0, 10.0, 4),
    (0, 2, 0, 5.0, 3),
    (0, 3, -1, None, 1),
    (0, 4, -1, None, 1),
    (0, 5, -1, None, 2),
    (1, 1, 0, 15.0, 4),
    (1, 2, 0, 6.0, 3),
    (1, 3, -1, None, 1),
    (1, 5, -1, None, 3),
]


def grown(sample, standard=False):
    return grow(
        sample, np.arange(len(sample)) * 7919, height_limit(sample.shape[1]), standard
    )


def test_leaf_correction():
    expected = [0, 0, 0.154431330, 1.207392358, 1.851655907, 10.244770920, 13.017373987]
    assert leaf_correction(np.array([0, 1, 2, 3, 4, 256, 1024])) == pytest.approx(
        expected
    )
    assert leaf_correction(np.array([2]), standard=True) == [1]


def test_values_equal_to_threshold_go_to_right_child():
    forest = Forest(pa.table(list(zip(*EXAMPLE_NODES)), names=NODE_COLUMNS))
    points = np.array([[1.0], [6.0], [10.0], [20.0]])
    assert forest.node_no[forest.leaves(points)].tolist() == [
        [4, 4],
        [5, 5],
        [3, 5],
        [3, 3],
    ]
    assert forest.mean_path(points) == pytest.approx([2, 2.680912, 2.103696, 1])


def test_constant_rows_follow_right_branch_to_height_limit():
    forest = Forest(grown(np.full((3, 4, 1), 7.0)))
    assert forest.mean_path(np.array([[7.0], [6.9]])) == pytest.approx([3.851656, 1])


@hypothesis_settings
@given(samples)
def test_trees_match_training_samples(sample):
    for tree, rows in zip(
        trees_from_nodes(grown(sample).to_pandas()), sample, strict=True
    ):
        assert_tree_matches_sample(tree, rows)


@hypothesis_settings
@given(samples)
def test_standard_trees_split_only_on_non_constant_features(sample):
    for tree, rows in zip(
        trees_from_nodes(grown(sample, standard=True).to_pandas()), sample, strict=True
    ):
        feature, threshold, _ = tree[1]
        non_constant = rows.min(axis=0) < rows.max(axis=0)
        assert (
            non_constant[feature] if threshold is not None else not non_constant.any()
        )


@hypothesis_settings
@given(samples, st.booleans(), st.integers(0, 99))
def test_corrupted_forest_traversal_matches_reference(sample, standard, seed):
    rng = np.random.default_rng(seed)
    nodes = grown(sample, standard)
    nodes = nodes.take(rng.permutation(len(nodes))[: 1 + len(nodes) * 9 // 10])
    if seed % 2:
        perturbed = pc.multiply(
            nodes["threshold"], rng.choice([1, 1, 0.5, -1], len(nodes))
        )
        nodes = nodes.drop_columns("threshold").append_column("threshold", perturbed)
    thresholds = nodes["threshold"].drop_null().to_numpy()
    points = np.vstack(
        [*sample, np.repeat(thresholds[:, None], sample.shape[2], axis=1)]
    )
    trees = trees_from_nodes(nodes.to_pandas())
    forest = Forest(nodes, standard)
    running_means = forest.mean_paths(points, range(1, len(trees) + 1))
    for num_trees in range(1, len(trees) + 1):
        expected = reference_mean_path_lengths(trees[:num_trees], points, standard)
        np.testing.assert_allclose(
            running_means[:, num_trees - 1], expected, atol=1e-11
        )
    assert np.array_equal(forest.mean_path(points), running_means[:, -1])


def test_features_and_thresholds_are_uniform():
    corners = np.broadcast_to(np.array([[0.0] * 4, [1.0] * 4]), (8000, 2, 4))
    roots = grown(corners).to_pandas().query("node_no == 1")
    for choices in (roots.feature_no, (roots.threshold * 4).astype(int)):
        assert np.bincount(choices) / 8000 == pytest.approx([0.25] * 4, abs=0.02)


@pytest.mark.parametrize("variant", ["minmax", "standard"])
@pytest.mark.parametrize("columns", [("x",), ("x", "y")])
def test_large_forests_converge_to_expected_path_lengths(variant, columns):
    points = np.random.default_rng(0).lognormal(0, 1, (120, len(columns))).round(1)
    trainer = ForestTrainer(
        (), Features(columns), ForestParams(2000, 32, variant=variant)
    )
    standard = variant == "standard"
    forest = Forest(
        trainer.grow(pa.table(list(points.T), names=columns), None), standard
    )
    expected = expected_path_lengths(points, points, 32, standard, trees=2000)
    np.testing.assert_allclose(forest.mean_path(points), expected, atol=0.25)


def test_smaller_forest_is_prefix_of_larger_forest():
    training_data = pa.table({"x": np.random.default_rng(0).normal(size=200)})
    small, large = (
        ForestTrainer((), X, ForestParams(n, 64)).grow(training_data, None)
        for n in (5, 9)
    )
    assert (
        trees_from_nodes(small.to_pandas()) == trees_from_nodes(large.to_pandas())[:5]
    )


def test_weights_are_equivalent_to_duplicate_rows_in_any_order():
    values = np.random.default_rng(0).integers(30, size=200).astype(float)
    distinct, weights = zip(*Counter(values).items())
    trainer = ForestTrainer((), X, ForestParams(10, 64))
    weighted = trainer.grow(pa.table({"x": distinct, "w": weights}), "w")
    assert weighted.equals(trainer.grow(pa.table({"x": values[::-1]}), None))


@pytest.mark.parametrize(
    "wrong",
    [
        {"trees": 0},
        {"sample_size": -1},
        {"seed": 1.5},
        {"trees": True},
        {"variant": "x"},
    ],
)
def test_invalid_parameters_are_rejected(wrong):
    with pytest.raises(ValueError):
        ForestParams(**wrong)
