"""Tests for hyperparameter tuning with Spark ML's built-in tuners and OnePassCrossValidator."""

import numpy as np
import pytest
from pyspark.ml.tuning import (
    CrossValidator,
    CrossValidatorModel,
    ParamGridBuilder,
    TrainValidationSplit,
)

from lonepine.ml import (
    AgreementEvaluator,
    IsolationForest,
    IsolationForestModel,
    OnePassCrossValidator,
)
from lonepine.operators.forest.params import ForestParams
from lonepine.operators.forest.training import FittedForests
from lonepine.plans.common import read_clean_opens, per_symbol_training_set
from lonepine.plans.detection import contamination_labels
from lonepine.plans.evaluation import ParamGrid
from lonepine.plans.saved_scoring import model_transform
from lonepine.plans.tuning import tune_detector
from tests.forest_checks import min_max_scores
from tests.plain_forest import reference_mean_path_lengths, trees_from_nodes
from tests.support import assert_same_rows, read_clean_bars_pandas, to_sorted_pandas

GRID = ParamGrid(tree_counts=(12, 4), sample_sizes=(8, 32))


@pytest.fixture
def labelled(spark):
    return spark.range(0, 300, 1, 2).selectExpr(
        "id % 2 as g",
        "if(id % 37 = 0, 9 + id, round(sin(id), 1)) as open",
        "if(id % 37 = 0 or id = 5, -1, 1) as truth",
        "int(id % 7 % 2) as fold",
    )


@pytest.fixture
def grown(monkeypatch):
    """Record the parameters of every set of forests that is trained and stored."""
    recorded_params = []
    original_stored = FittedForests.stored
    monkeypatch.setattr(
        FittedForests,
        "stored",
        lambda f: recorded_params.append(f.params) or original_stored(f),
    )
    return recorded_params


def build_param_maps(estimator, grid):
    builder = ParamGridBuilder().addGrid(estimator.numTrees, grid.tree_counts)
    return builder.addGrid(estimator.sampleSize, grid.sample_sizes).build()


def test_evaluator_metrics_match_hand_computed_values(spark, tmp_path):
    label_pairs = [
        (-1, -1),
        (-1, 1),
        (-1, 1),
        (1, -1),
        (1, 1),
        (1, 1),
        (1, 1),
        (None, 1),
    ]
    df = spark.createDataFrame(label_pairs, "found int, baseline_label int")
    AgreementEvaluator(predictionCol="found").save(f"{tmp_path}/evaluator")
    evaluator = AgreementEvaluator.load(f"{tmp_path}/evaluator")
    expected = {
        "matching": 4,
        "matching_pct": 50,
        "precision": 1 / 3,
        "recall": 0.5,
        "f1": 0.4,
    }
    for name, value in expected.items():
        assert evaluator.evaluate(df, {evaluator.metricName: name}) == pytest.approx(
            value
        )
    assert evaluator.evaluate(df.limit(0)) == 0 and evaluator.isLargerBetter()
    with pytest.raises(ValueError, match="metricName"):
        evaluator.evaluate(df, {evaluator.metricName: "other"})


def test_train_validation_split_fits_one_forest_per_sample_size(labelled, grown):
    estimator = IsolationForest(groupCols=["g"])
    evaluator = AgreementEvaluator(labelCol="truth")
    tuned_model = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=build_param_maps(estimator, ParamGrid()),
        evaluator=evaluator,
        parallelism=6,
    ).fit(labelled)
    *tuning_params, refit_params = grown
    assert sorted(tuning_params, key=str) == [
        ForestParams(200, n) for n in (1024, 256, 512)
    ]
    assert (
        len(tuned_model.validationMetrics) == 12
        and refit_params == tuned_model.bestModel.forest_params()
    )


def test_shared_forest_matches_standalone_fit(labelled, grown):
    estimator = IsolationForest(groupCols=["g"], sampleSize=16)
    param_maps = [
        {estimator.numTrees: 3, estimator.scaling: "train"},
        {estimator.numTrees: 9},
    ]
    shared_model = estimator.fit(labelled, param_maps)[0]
    assert grown == [ForestParams(9, 16)]
    standalone_model = estimator.fit(labelled, param_maps[0])
    assert_same_rows(
        shared_model.transform(labelled),
        standalone_model.transform(labelled),
        tolerance=0,
    )


def test_one_pass_cross_validator_matches_spark_cross_validator(labelled, tmp_path):
    estimator = IsolationForest(groupCols=["g"])
    cv_kwargs = {
        "estimator": estimator,
        "estimatorParamMaps": build_param_maps(estimator, GRID),
        "evaluator": AgreementEvaluator(labelCol="truth", metricName="f1"),
        "numFolds": 2,
        "foldCol": "fold",
        "parallelism": 4,
    }
    expected = CrossValidator(**cv_kwargs).fit(labelled)
    OnePassCrossValidator(**cv_kwargs).fit(labelled).save(f"{tmp_path}/tuned")
    actual = CrossValidatorModel.load(f"{tmp_path}/tuned")
    assert (
        actual.avgMetrics == pytest.approx(expected.avgMetrics)
        and len(set(actual.avgMetrics)) > 1
    )
    assert actual.stdMetrics == pytest.approx(expected.stdMetrics)
    assert_same_rows(
        actual.bestModel.forests.nodes(),
        expected.bestModel.forests.nodes(),
        tolerance=0,
    )
    cv_kwargs["estimatorParamMaps"] = [{estimator.threshold: 0.7}]
    with pytest.raises(ValueError, match="use a CrossValidator"):
        OnePassCrossValidator(**cv_kwargs).fit(labelled)


def test_tune_detector_reports_holdout_metrics_and_saves_best_model(
    spark, odd_dir, tmp_path
):
    result_df = tune_detector(spark, odd_dir, tmp_path, GRID)
    report = to_sorted_pandas(result_df).set_index(
        ["symbol", "fold", "trees", "subsample"]
    )
    bars = read_clean_bars_pandas(odd_dir)
    baseline_flags = (
        to_sorted_pandas(contamination_labels(spark, odd_dir), "bar_id").anomaly_label
        == -1
    )
    bars = bars.assign(fold=bars.bar_id % 3, baseline=baseline_flags)
    bars = bars[bars.groupby("symbol").fold.transform("nunique") > 1]
    assert "ONE" not in set(bars.symbol)
    assert len(report) == 4 * bars.groupby(["symbol", "fold"]).ngroups

    training_set = per_symbol_training_set(
        read_clean_opens(spark, odd_dir).where("pmod(bar_id, 3) <> 1")
    )
    nodes = to_sorted_pandas(training_set.fit(ForestParams(4, 32)).nodes())
    for symbol, held_out in bars[bars.fold == 1].groupby("symbol"):
        path_lengths = reference_mean_path_lengths(
            trees_from_nodes(nodes[nodes.symbol == symbol]), held_out.open
        )
        flags = min_max_scores(path_lengths) >= 0.5
        row = report.loc[symbol, 1, 4, 32]
        expected_counts = len(path_lengths), *map(
            sum, (flags, held_out.baseline, flags == held_out.baseline)
        )
        assert (
            row.n,
            row.flagged,
            row.baseline_flagged,
            row.matching,
        ) == expected_counts
        assert row.mean_path == pytest.approx(path_lengths.mean())

    grid_totals = report.groupby(["trees", "subsample"]).agg(
        {"matching": "sum", "chosen": "all"}
    )
    best_params = grid_totals.matching.idxmax()
    assert list(grid_totals.index[grid_totals.chosen]) == [best_params]
    saved_totals = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/totals"), "trees", "subsample"
    )
    assert list(saved_totals.differing) == list(len(bars) - grid_totals.matching)
    np.testing.assert_allclose(
        saved_totals.matching_pct, 100 * grid_totals.matching / len(bars)
    )

    model = IsolationForestModel.load(f"{tmp_path}/model")
    refit_forests = per_symbol_training_set(read_clean_opens(spark, odd_dir)).fit(
        ForestParams(*map(int, best_params))
    )
    assert_same_rows(model.forests.nodes(), refit_forests.nodes(), tolerance=0)
    scored_df = model_transform(spark, odd_dir, model_dir=tmp_path).dropna()
    assert scored_df.count() == len(read_clean_bars_pandas(odd_dir))


def test_tuning_is_invariant_to_row_order_and_skew_handling(
    spark, odd_dir, tmp_path, request
):
    expected = tune_detector(
        spark, odd_dir, grid=ParamGrid((5,), (8,)), folds=2
    ).toArrow()
    bars_df = spark.read.parquet(f"{odd_dir}/daily_bars.parquet")
    bars_df.repartition(3).sortWithinPartitions("high").write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )
    request.getfixturevalue("small_tasks")
    assert_same_rows(
        tune_detector(spark, tmp_path, grid=ParamGrid((5,), (8,)), folds=2), expected
    )
