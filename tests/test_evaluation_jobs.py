"""Tests for the detector evaluation jobs."""

import math

import numpy as np
import pytest

from lonepine.operators.forest.params import ForestParams
from lonepine.operators.labels import train_and_detect
from lonepine.plans import evaluation
from lonepine.plans.common import MAIN_PARAMS, OPEN, read_clean_opens
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.tables import read_table
from tests.forest_checks import (
    assert_path_lengths_near_expected,
    assert_scaled_and_labelled,
    min_max_scores,
)
from tests.plain_forest import (
    expected_path_lengths,
    reference_mean_path_lengths,
    trees_from_nodes,
)
from tests.support import assert_same_rows, read_clean_bars_pandas, to_sorted_pandas


def test_holdout_bars_are_scored_but_excluded_from_training(spark, odd_dir, tmp_path):
    result = evaluation.holdout_evaluation(spark, odd_dir, tmp_path)
    labelled = to_sorted_pandas(result, "bar_id")
    assert list(labelled.bar_id) == list(read_clean_bars_pandas(odd_dir).bar_id)
    agreement = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/holdout_agreement"))
    for (symbol, split), rows in labelled.groupby(["symbol", "split"]):
        train_opens = labelled.open[
            (labelled.symbol == symbol) & (labelled.split == "train")
        ]
        if train_opens.empty:
            assert rows.anomaly_label.isna().all()
        else:
            assert_path_lengths_near_expected(
                rows.avg_path_length, train_opens, rows.open, 512
            )
            assert_scaled_and_labelled(rows)
        labels_match = rows.anomaly_label == rows.baseline_label
        np.testing.assert_allclose(rows.matching_pct, 100 * labels_match.mean())
        assert (
            agreement.set_index(["symbol", "split"]).matching[symbol, split]
            == labels_match.sum()
        )

    train_df = result.where("split = 'train'").select(
        "bar_id", "symbol", "open", "avg_path_length"
    )
    standalone = train_and_detect(
        train_df.drop("avg_path_length"), ["symbol"], OPEN, MAIN_PARAMS
    )
    assert_same_rows(standalone.select(*train_df.columns), train_df, tolerance=0)


def test_each_sweep_result_matches_standalone_forest(spark, odd_dir, tmp_path):
    trials = to_sorted_pandas(
        evaluation.parameter_sweep(spark, odd_dir, tmp_path), "symbol"
    )
    flags = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/sweep_flags"), "bar_id")
    baseline = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/sweep_baseline_flags"))
    assert len(trials) == 12 * read_clean_bars_pandas(odd_dir).symbol.nunique()
    for trial in trials.itertuples():
        assert trial.baseline_flagged == (baseline.symbol == trial.symbol).sum()
        assert trial.baseline_flagged <= math.ceil(trial.n / 100)
        mismatch_count = trial.flagged + trial.baseline_flagged - 2 * trial.both_flagged
        assert trial.matching == trial.n - mismatch_count
        assert trial.matching_pct == pytest.approx(100 * trial.matching / trial.n)
    bars = read_clean_opens(spark, odd_dir)
    for trees, size in [(50, 256), (150, 1024)]:
        standalone = to_sorted_pandas(
            train_and_detect(bars, ["symbol"], OPEN, ForestParams(trees, size)),
            "bar_id",
        )
        trial_filter = f"trees == {trees} and subsample == {size}"
        means = standalone.groupby("symbol").avg_path_length.mean()
        np.testing.assert_allclose(trials.query(trial_filter).mean_path, means)
        assert list(flags.query(trial_filter).bar_id) == list(
            standalone.bar_id[standalone.anomaly_label == -1]
        )


@pytest.mark.parametrize("counts", [(), (0,), (5, 5), (1.5,)])
def test_invalid_param_grid_is_rejected(counts):
    with pytest.raises(ValueError, match="tree_counts"):
        evaluation.ParamGrid(tree_counts=counts)


def test_incremental_training_keeps_trees_and_stops_when_labels_converge(
    spark, sample_dir, tmp_path
):
    report = to_sorted_pandas(
        evaluation.grow_until_stable(spark, sample_dir, tmp_path), "trees"
    )
    store = ForestStore(spark, f"{tmp_path}/forests")
    nodes = to_sorted_pandas(store.load().nodes())
    catalog = to_sorted_pandas(store.catalog()).set_index("symbol")
    assert report[report.is_final].trees.nunique() > 1
    for symbol, opens in read_clean_bars_pandas(sample_dir).groupby("symbol").open:
        trees = trees_from_nodes(nodes[nodes.symbol == symbol])
        steps = report[report.symbol == symbol]
        assert list(steps.trees) == list(range(50, len(trees) + 1, 50))
        assert list(steps.is_final) == [False] * (len(steps) - 1) + [True]
        assert catalog.trees[symbol] == len(trees)
        previous_flags = None
        for step in steps.itertuples():
            path_lengths = reference_mean_path_lengths(trees[: step.trees], opens)
            flags = min_max_scores(path_lengths) >= 0.5
            changed_count = (
                np.nan if previous_flags is None else (flags != previous_flags).sum()
            )
            np.testing.assert_allclose(
                step[3:7], [len(opens), path_lengths.mean(), flags.sum(), changed_count]
            )
            assert step.is_final == (
                changed_count <= len(opens) / 1000 or step.trees == 200
            )
            previous_flags = flags


def test_label_stability_aggregates_votes_from_independent_forests(spark, odd_dir):
    stability = to_sorted_pandas(evaluation.label_stability(spark, odd_dir), "bar_id")
    assert list(stability.bar_id) == list(read_clean_bars_pandas(odd_dir).bar_id)
    assert (stability.min_path <= stability.mean_path).all() and (
        stability.mean_path <= stability.max_path
    ).all()
    for _, rows in stability.groupby("symbol"):
        expected = expected_path_lengths(rows.open, rows.open, 256)
        assert np.mean(abs(rows.mean_path - expected) <= 0.75) >= 0.99
    hot = stability[stability.symbol == "HOT"]
    assert (hot.min_path < hot.max_path).all()
    assert (
        hot.votes[hot.mean_path.idxmin()] == 5
        and hot.votes[hot.mean_path.idxmax()] == 0
    )
    assert not stability[stability.symbol == "FLAT"].votes.any()


def test_backtest_has_no_lookahead_bias(spark, odd_dir, tmp_path):
    result = evaluation.walk_forward_detection(spark, odd_dir)
    scored = to_sorted_pandas(result, "bar_id")
    bars = read_clean_bars_pandas(odd_dir)
    year = bars.ts.dt.tz_convert("UTC").dt.year
    first_year = year.groupby(bars.symbol).transform("min")
    assert list(scored.bar_id) == list(bars.bar_id[year > first_year])
    for (symbol, test_year), rows in scored.groupby(["symbol", scored.ts.dt.year]):
        train_opens = bars.open[(bars.symbol == symbol) & (year < test_year)]
        assert (rows.training_rows == len(train_opens)).all()
        assert_path_lengths_near_expected(
            rows.avg_path_length, train_opens, rows.open, 256
        )
        assert rows.anomaly_score.between(0, 1).all()
        assert list(rows.anomaly_label == -1) == list(rows.anomaly_score >= 0.5)

    cutoff_filter = "year(ts) <= 2023"
    truncated_bars = read_table(spark, odd_dir, "daily_bars").where(cutoff_filter)
    truncated_bars.write.parquet(f"{tmp_path}/daily_bars.parquet")
    assert_same_rows(
        evaluation.walk_forward_detection(spark, tmp_path), result.where(cutoff_filter)
    )
