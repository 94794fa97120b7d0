"""Tests for the end-to-end watchlist pipeline and the CLI."""

import pytest

from lonepine import cli
from lonepine.operators.forest.params import ForestParams
from lonepine.plans import common, detection, watchlist
from lonepine.plans.common_sql import CLEAN_POLLS_SQL
from lonepine.plans.evaluation import ParamGrid
from tests.support import read_clean_bars_pandas, to_sorted_pandas, run_sql


def test_failed_run_resumes_without_recomputing_completed_steps(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_pipeline():
        job_kwargs = {
            "params": ForestParams(20, 64),
            "grid": ParamGrid((10, 20), (64,)),
        }
        return watchlist.watchlist_run(spark, odd_dir, tmp_path, **job_kwargs)

    def get_output_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    def fail(*_):
        raise OSError("made-up failure")

    baseline_calls = []
    original_fit = common.fresh_baseline
    for module in (common, detection):
        monkeypatch.setattr(
            module,
            "fresh_baseline",
            lambda *args: baseline_calls.append(args) or original_fit(*args),
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(watchlist, "write_sweep", fail)
        run_pipeline()
    assert len(baseline_calls) == 1 and (tmp_path / "holdout_bars").exists()
    mtimes_before = get_output_mtimes()
    manifest = to_sorted_pandas(run_pipeline()).set_index("symbol")
    written_tables = {
        path.parent.name
        for path, _ in get_output_mtimes().items() - mtimes_before.items()
    }
    assert written_tables == {
        "sweep",
        "sweep_flags",
        "sweep_baseline_flags",
        "manifest",
    }

    assert manifest.status.to_dict() == {
        **dict.fromkeys(["HOT", "CALM", "FLAT", "ONE", "A/B é"], "done"),
        **dict.fromkeys(["NEW", "\tTWO"], "no_history"),
        "NOVOL": "no_clean_rows",
    }
    assert manifest[manifest.status != "done"].iloc[:, 3:].isna().all(axis=None)
    bars = read_clean_bars_pandas(odd_dir)
    polled = run_sql(f"SELECT DISTINCT * FROM {CLEAN_POLLS_SQL}", odd_dir).to_pandas()
    scored = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/scored_bars"))
    sweep = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/sweep").where("trees = 20")
    ).set_index("symbol")
    for symbol, row in manifest[manifest.status == "done"].iterrows():
        symbol_scores = scored[scored.symbol == symbol]
        assert row.clean_rows == len(symbol_scores) == (bars.symbol == symbol).sum()
        assert row.live_rows == (polled.symbol == symbol).sum()
        assert (
            row.flagged
            == (symbol_scores.anomaly_label == -1).sum()
            == sweep.flagged[symbol]
        )
        assert row.baseline_flagged == (symbol_scores.baseline_label == -1).sum()
        assert (
            row.matching
            == (symbol_scores.anomaly_label == symbol_scores.baseline_label).sum()
        )
        assert row.matching == sweep.matching[symbol]


@pytest.mark.parametrize(
    "wrong",
    [{"symbols": []}, {"symbols": "HOT"}, {"params": ForestParams(variant="standard")}],
)
def test_rejects_invalid_arguments_before_writing_output(
    spark, odd_dir, tmp_path, wrong
):
    with pytest.raises(ValueError):
        watchlist.watchlist_run(spark, odd_dir, tmp_path, **wrong)
    assert not list(tmp_path.iterdir())


def test_cli_passes_options_to_job(spark, odd_dir, tmp_path):
    output_path = f"{tmp_path}/samples"
    forest_options = ["--trees=2", "--sample-size=3"]
    cli.main(
        ["tree_subsamples", "--input", odd_dir, "--save", output_path, *forest_options]
    )
    assert tuple(
        spark.read.parquet(output_path).groupBy().max("tree_no", "draw_no").first()
    ) == (1, 3)


@pytest.mark.parametrize(
    "options", [["--trees", "0"], ["--tree-counts", "5", "5"], ["--every"]]
)
def test_cli_rejects_invalid_options(options):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["watchlist_run", "--input", "anywhere", *options])
    assert exc_info.value.code == 2


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.find_jobs()) <= set(capsys.readouterr().out.split())
