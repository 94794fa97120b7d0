"""Forests trained in one run can be reused by any other, including from the CLI."""

import numpy as np
import pytest

from lonepine import cli
from lonepine.operators.forest import training
from lonepine.operators.forest.params import ForestParams
from lonepine.plans import detection, evaluation
from lonepine.plans.common import read_clean_opens, per_symbol_training_set
from lonepine.plans.saved_scoring import model_transform
from lonepine.sources.files import ScratchFolder
from lonepine.sources.forest_store import ForestStore
from lonepine.streaming.handover import model_handover
from tests.plain_forest import reference_mean_path_lengths, trees_from_nodes
from tests.support import assert_same_rows, read_clean_bars_pandas, to_sorted_pandas

SMALL_FOREST_PARAMS = ForestParams(10, 32)


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Run a job from the command line and return its result."""

    def run_cli_job(job, *options):
        cli.main(
            [job, "--input", odd_dir, "--save", f"{tmp_path}/{job}", *map(str, options)]
        )
        return to_sorted_pandas(spark.read.parquet(f"{tmp_path}/{job}"))

    return run_cli_job


def test_batch_and_streaming_jobs_score_with_saved_forests(run, tmp_path, monkeypatch):
    nodes = run("fit_forest", "--output", tmp_path / "model", "--trees", 5)
    monkeypatch.setattr(training, "grow", None)
    for job in ("model_transform", "stream_score", "model_handover"):
        scored = run(job, "--model", tmp_path / "model").dropna(subset="raw_score")
        assert scored.symbol.nunique() > 2
        for symbol, group in scored.groupby("symbol"):
            path_lengths = reference_mean_path_lengths(
                trees_from_nodes(nodes[nodes.symbol == symbol]), group.open
            )
            np.testing.assert_allclose(group.raw_score, 2**-path_lengths)


def test_history_and_polls_use_same_scaling_across_restart(spark, odd_dir, tmp_path):
    first_run, second_run = (
        model_handover(spark, odd_dir, tmp_path, params=SMALL_FOREST_PARAMS)
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run, tolerance=0)
    scored = to_sorted_pandas(first_run, "source", "source_id")
    history = scored[scored.source == "history"]
    assert list(history.source_id) == list(read_clean_bars_pandas(odd_dir).bar_id)
    assert not scored.duplicated(["source", "source_id", "ts"]).any()
    min_score, max_score = (
        scored.symbol.map(history.groupby("symbol").raw_score.agg(stat))
        for stat in ("min", "max")
    )
    scaled = (
        ((scored.raw_score - min_score) / (max_score - min_score))
        .clip(0, 1)
        .where(max_score > min_score, 0)
    )
    np.testing.assert_allclose(scored.scaled_score, scaled, atol=1e-9)
    decision_score = scored.scaled_score.where(
        scored.source == "history", scored.raw_score
    )
    assert list(scored.anomaly_label == -1) == list(decision_score >= 0.5)


def test_scoring_raises_when_forest_store_is_missing(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no forests"):
        model_transform(spark, odd_dir, model_dir=tmp_path)


def test_streaming_jobs_accept_symbol_interval_and_newest_only_options(run):
    polls = run("live_monitor", "--symbols", "hot", "--newest-only", "--trees", 5)
    assert set(polls.symbol) == {"HOT"} and polls.poll_id.is_unique
    bars = run(
        "stream_watchlist",
        "--symbols",
        "calm",
        "--lookback",
        "2d",
        "--bar-interval",
        "1d",
    )
    assert list(bars.sort_values("bar_start").is_newest) == [False, True]
    assert set(run("stream_bars", "--bar-minutes", 20).bar_start.dt.minute) == {
        0,
        20,
        40,
    }


def test_stored_params_reproduce_incrementally_trained_forest(spark, odd_dir, tmp_path):
    evaluation.grow_until_stable(
        spark, odd_dir, tmp_path, SMALL_FOREST_PARAMS, most_trees=20
    )
    store = ForestStore(spark, f"{tmp_path}/forests")
    stored_params = (
        store.catalog().select("trees", "sample_size", "seed").distinct().collect()
    )
    refitted = per_symbol_training_set(read_clean_opens(spark, odd_dir)).fit(
        ForestParams(*stored_params[0])
    )
    assert_same_rows(store.load().nodes(), refitted.nodes(), tolerance=0)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (detection.detect_and_compare, 2),
        (evaluation.holdout_evaluation, 3),
        (evaluation.parameter_sweep, 3),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_materialize_few_intermediate_tables(
    spark, odd_dir, monkeypatch, job, tables
):
    scratch_folders = []
    monkeypatch.setattr(
        ScratchFolder, "remove_at_exit", lambda folder: scratch_folders.append(folder)
    )
    job(spark, odd_dir)
    assert len(scratch_folders) == tables
    assert sum(folder.exists() for folder in scratch_folders) <= 1
