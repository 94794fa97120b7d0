"""Tests for the Spark operators that train and score forests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lonepine.operators.forest.backtest import walk_forward
from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.scoring import (
    ScoreSpec,
    baseline_paths,
    feature_contributions,
    mean_path,
    score,
    score_and_persist_forests,
    apply_score_specs,
    tree_paths,
)
from lonepine.operators.forest.training import FittedForests, TrainingSet
from lonepine.operators.forest.whole_trees import grow_whole_trees
from lonepine.operators.labels import flag_highest_scores, train_and_detect
from lonepine.session import BROADCAST_BYTES, ROWS_PER_TASK
from lonepine.sources.scratch import materialize
from tests.plain_forest import (
    reference_mean_path_lengths,
    trees_from_nodes,
    path_length_adjustment,
)
from tests.support import assert_same_rows, to_sorted_pandas, physical_plan

X, XY = Features(("x",)), Features(("x", "y"))
SMALL = ForestParams(trees=20, sample_size=64)
TINY = ForestParams(trees=4, sample_size=8)


@pytest.fixture
def points(spark):
    """Return points skewed to group 0, with a null key, an all-NaN group and scattered NaNs."""
    return spark.range(0, 700, 1, 3).selectExpr(
        "id",
        "case when id < 500 then 0 when id < 690 then nullif(id % 3 + 1, 3) else 9 end as g",
        "case when id % 50 = 7 or id >= 690 then double('nan') else sin(id) end as x",
        "id % 7 as y",
    )


@pytest.mark.parametrize(
    "task_rows", ["150", "1000"], ids=["a crowded group", "ordinary groups"]
)
def test_scoring_persists_each_trained_tree_once(points, configure, task_rows):
    configure({ROWS_PER_TASK: task_rows})
    fitted = TrainingSet(points, ["g"], XY).fit(SMALL)
    scored, persisted = score_and_persist_forests(fitted)
    assert_same_rows(scored, score(points, fitted))
    assert_same_rows(persisted.nodes(), fitted.nodes())
    assert persisted.params == SMALL and "GroupsInArrow" not in physical_plan(
        persisted.nodes()
    )


@pytest.mark.parametrize("features", [X, XY], ids=["one feature", "two features"])
def test_all_scoring_strategies_match_reference(
    points, small_tasks, configure, features
):
    fitted = TrainingSet(points, ["g"], features).fit(SMALL)
    nodes = materialize(fitted.nodes())
    training_scores = score(points, fitted)
    broadcast_scores = score(points, Forests(nodes, ["g"], features))
    assert "Exchange" not in physical_plan(broadcast_scores)
    configure({BROADCAST_BYTES: "0"})
    node_cogroup_scores = score(points, Forests(nodes, ["g"], features))
    configure({BROADCAST_BYTES: "20000"})
    semi_join_scores = score(points, Forests(nodes, ["g"], features))
    assert "LeftSemi" in physical_plan(semi_join_scores)
    pool_cogroup_scores = score(points.select("*"), fitted)
    assert "CoGroup" in physical_plan(
        node_cogroup_scores
    ) and "CoGroup" in physical_plan(pool_cogroup_scores)
    for actual in (
        broadcast_scores,
        node_cogroup_scores,
        semi_join_scores,
        pool_cogroup_scores,
    ):
        assert_same_rows(actual, training_scores, tolerance=0)

    scored = to_sorted_pandas(training_scores, "id").fillna({"g": -1})
    all_nodes = to_sorted_pandas(nodes).fillna({"g": -1})
    assert list(scored.avg_path_length.isna()) == list(scored.x.isna())
    for group, rows in scored.dropna().groupby("g"):
        trees = trees_from_nodes(all_nodes[all_nodes.g == group])
        expected = reference_mean_path_lengths(trees, rows[list(features.columns)])
        np.testing.assert_allclose(rows.avg_path_length, expected)
    mean_path_lengths = (
        to_sorted_pandas(tree_paths(points, fitted)).groupby("id").path_length.mean()
    )
    np.testing.assert_allclose(mean_path_lengths, scored.dropna().avg_path_length)


def test_hot_group_of_identical_values_is_split_across_tasks(spark, small_tasks):
    df = spark.range(0, 3000, 1, 1).selectExpr("id", "0 as g", "1d as x")
    forests = TrainingSet(df, ["g"], X).fit(SMALL)
    batch_size_spec = ScoreSpec(
        forests, "company bigint", lambda _, batch: [[len(batch)] * len(batch)]
    )
    assert (
        apply_score_specs(df, batch_size_spec).agg(F.max("company")).first()[0]
        < 2 * 150
    )


@pytest.mark.parametrize("keys", [["g"], []])
@pytest.mark.parametrize("id_column", ["id", None])
def test_downsampled_forests_do_not_depend_on_row_order(
    points, as_on_a_cluster, keys, id_column
):
    shuffled = points.repartition(5).sortWithinPartitions(F.desc("y"))
    results = (
        train_and_detect(df, keys, XY, TINY, id_column) for df in (points, shuffled)
    )
    assert_same_rows(*results, tolerance=0)


def test_samples_from_downsampled_group_are_uniform_and_independent(spark, small_tasks):
    df = spark.range(20_000).withColumn("x", F.col("id"))
    params = ForestParams(100, 100)
    training = TrainingSet(df, [], X, id_column="id")
    assert training.thinned(params).count() < 12_000
    samples = to_sorted_pandas(training.fit(params).samples())
    assert samples.groupby("tree_no").id.nunique().tolist() == [100] * 100
    assert np.bincount(samples.id // 2000) == pytest.approx([1000] * 10, abs=130)
    # With independent trees, a row is never sampled with probability (1 - 100/20000) ** 100.
    assert samples.id.nunique() == pytest.approx(20_000 * (1 - 0.995**100), abs=140)


def test_duplicate_rows_are_sampled_proportionally(spark, small_tasks):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1e12, id) as x")
    nodes = TrainingSet(df, [], X).fit(ForestParams(100, 100)).nodes()
    duplicate_counts = to_sorted_pandas(nodes.where("node_no = 2")).node_size
    assert duplicate_counts.mean() == pytest.approx(100 / 3, abs=1.5)
    assert duplicate_counts.std() == pytest.approx(np.sqrt(100 * 2 / 9), abs=1.2)


def test_injected_outlier_is_the_only_anomaly(spark):
    df = spark.range(512).selectExpr("if(id = 511, 1e6, id / 510) as x")
    flagged = train_and_detect(df, [], X, ForestParams(100, 512)).where(
        "anomaly_label = -1"
    )
    assert [(row.x, row.anomaly_score) for row in flagged.collect()] == [(1e6, 1.0)]


def test_baseline_flags_contamination_fraction_with_multiple_features(
    points, small_tasks
):
    forests = TrainingSet(points, ["g"], XY).fit(ForestParams(variant="standard"))
    scored = materialize(apply_score_specs(points, baseline_paths(forests)))
    exact = to_sorted_pandas(
        flag_highest_scores(scored, forests, 0.1).where("g = 0")
    ).dropna()
    np.testing.assert_allclose(exact.cutoff, exact.baseline_score.quantile(0.9))
    assert (exact.baseline_label == -1).sum() == 49
    approximate = flag_highest_scores(scored, forests, 0.1, accuracy=100)
    assert approximate.where("g = 0 and baseline_label = -1").count() == pytest.approx(
        49, abs=6
    )


def test_scoring_rejects_forests_with_mismatched_keys(points):
    grouped, ungrouped = (
        TrainingSet(points, keys, X).fit(SMALL) for keys in (["g"], [])
    )
    with pytest.raises(ValueError, match="same keys"):
        apply_score_specs(points, mean_path(grouped), mean_path(ungrouped, "other"))


def test_distributed_tree_build_matches_single_task_build(spark, configure):
    df = spark.range(60).selectExpr(
        "id < 12 as g", "if(id < 12, 1, sin(id)) as x", "x * x as y"
    )
    single_task_nodes = materialize(grow_whole_trees(df, ["g"], ["x", "y"]))
    configure({ROWS_PER_TASK: "10"})
    assert_same_rows(
        grow_whole_trees(df, ["g"], ["x", "y"]), single_task_nodes, tolerance=0
    )


@pytest.mark.parametrize("id_column", ["id", None])
def test_downsampling_does_not_change_nodes(spark, configure, id_column):
    df = spark.range(5000).selectExpr(
        "id", "id % 2 as g", "round(sin(id), 2) * (id % 3 - 1) as x"
    )
    expected_nodes = materialize(
        TrainingSet(df, ["g"], X, id_column=id_column).fit(TINY).nodes()
    )
    configure({ROWS_PER_TASK: "150"})
    training = TrainingSet(df, ["g"], X, id_column=id_column)
    assert 0 < training.thinned(TINY).count() < 500
    assert_same_rows(training.fit(TINY).nodes(), expected_nodes, tolerance=0)


def test_downsampled_forest_is_prefix_of_larger_forest(points, small_tasks):
    training = TrainingSet(points, ["g"], X)
    large_params = ForestParams(100, TINY.sample_size)
    incremental_nodes = (
        training.fit(TINY).nodes().union(training.fit(large_params, TINY.trees).nodes())
    )
    assert_same_rows(
        incremental_nodes, training.fit(large_params).stored().nodes(), tolerance=0
    )


@pytest.mark.parametrize("params", [SMALL, TINY], ids=["whole pools", "thinned pools"])
def test_backtest_is_unchanged_for_oversized_groups(points, configure, params):
    expected = materialize(walk_forward(points, ["g"], "y", X, params))
    configure({ROWS_PER_TASK: "150"})
    assert_same_rows(walk_forward(points, ["g"], "y", X, params), expected, tolerance=0)


def test_earlier_periods_are_unchanged_when_group_becomes_oversized(points, configure):
    configure({ROWS_PER_TASK: "450"})
    expected = walk_forward(points.where("y < 6"), ["g"], "y", X, TINY)
    assert_same_rows(
        walk_forward(points, ["g"], "y", X, TINY).where("y < 6"), expected, tolerance=0
    )


def test_zero_weight_rows_are_excluded_from_training(points, small_tasks):
    df = points.withColumn("trains", (F.col("y") > 1).cast("long"))
    weighted = score(df, TrainingSet(df, ["g"], X).reweighted("trains").fit(SMALL))
    filtered = score(df, TrainingSet(df.where("trains = 1"), ["g"], X).fit(SMALL))
    assert_same_rows(weighted, filtered, tolerance=0)


@pytest.mark.parametrize(("keys", "first_tree"), [([], 0), (["g"], 30)])
def test_few_forests_are_split_across_tasks_without_changing_nodes(
    points, monkeypatch, keys, first_tree
):
    forests = TrainingSet(points.where("g = 0"), keys, XY).fit(
        ForestParams(100, 512), first_tree
    )
    parallel_nodes = materialize(
        forests.nodes().withColumn("task", F.spark_partition_id())
    )
    assert (
        forests.ranges_per_forest() == 8
        and parallel_nodes.select("task").distinct().count() >= 4
    )
    monkeypatch.setattr(FittedForests, "ranges_per_forest", lambda _: 1)
    assert_same_rows(parallel_nodes.drop("task"), forests.nodes(), tolerance=0)


def test_many_forests_are_split_only_when_oversized(points):
    training = TrainingSet(points, ["id"], XY)
    assert training.fit(ForestParams(200, 1024)).ranges_per_forest() == 1
    assert training.fit(ForestParams(10_000, 4096)).ranges_per_forest() == 40


def test_contributions_are_additive_and_identify_anomalous_feature(spark):
    df = spark.range(200).selectExpr(
        "id", "array(sin(id), if(id = 7, 99, cos(3 * id))) as v"
    )
    forests = TrainingSet(df, [], Features(("v",), 2)).fit().stored()
    explained = to_sorted_pandas(
        apply_score_specs(df, mean_path(forests), feature_contributions(forests)), "id"
    )
    contributions = np.stack(explained.credit_v)
    np.testing.assert_allclose(
        contributions.sum(1), path_length_adjustment(200) - explained.avg_path_length
    )
    assert contributions[7, 1] > 5 and abs(contributions[7, 0]) < 1
