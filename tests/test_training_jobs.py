"""Tests for the jobs that train and persist forests."""

import numpy as np

from lonepine.operators.forest.audit import audit_forests
from lonepine.operators.forest.params import ForestParams
from lonepine.plans import training
from lonepine.plans.common import load_saved_forests
from lonepine.plans.common_sql import IS_CLEAN_SQL
from lonepine.plans.history_sql import REFRESHED_HISTORY_SQL
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.tables import PRICES
from tests.forest_checks import (
    assert_path_lengths_near_expected,
    assert_scaled_and_labelled,
    assert_tree_matches_sample,
)
from tests.plain_forest import trees_from_nodes
from tests.support import (
    assert_same_rows,
    read_clean_bars_pandas,
    to_sorted_pandas,
    run_sql,
)


def test_each_tree_samples_bars_independently_without_replacement(spark, odd_dir):
    bars = read_clean_bars_pandas(odd_dir)
    samples = to_sorted_pandas(
        training.tree_subsamples(spark, odd_dir), "symbol", "tree_no", "draw_no"
    )
    assert len(samples.merge(bars, on=["symbol", "bar_id", "open"])) == len(samples)
    for symbol, symbol_bars in bars.groupby("symbol"):
        sample_size = min(256, len(symbol_bars))
        rows = samples[samples.symbol == symbol]
        assert list(rows.draw_no) == list(range(1, sample_size + 1)) * 100
        assert (np.diff(rows.bar_id.to_numpy().reshape(100, sample_size)) > 0).all()
        fraction = sample_size / len(symbol_bars)
        counts = rows.bar_id.value_counts().reindex(symbol_bars.bar_id, fill_value=0)
        assert (
            np.mean(
                abs(counts - 100 * fraction)
                <= 1 + 40 * np.sqrt(fraction * (1 - fraction))
            )
            >= 0.99
        )


def test_fits_one_tree_on_all_bars_per_symbol_and_year(spark, odd_dir):
    bars = read_clean_bars_pandas(odd_dir)
    nodes = to_sorted_pandas(training.grow_trees(spark, odd_dir)).assign(tree_no=0)
    nodes["feature_no"] = [
        -1 if name is None else PRICES.index(name) for name in nodes.feature
    ]
    assert list(nodes.depth) == list(np.log2(nodes.node_no).astype(int))
    assert list(nodes.feature.isna()) == list(nodes.threshold.isna())
    samples = bars.groupby(["symbol", bars.ts.dt.tz_convert("UTC").dt.year])
    trees = nodes.groupby(["symbol", "sample_year"])
    for (sample_key, sample), (tree_key, tree) in zip(samples, trees, strict=True):
        assert sample_key == tree_key
        assert_tree_matches_sample(
            trees_from_nodes(tree)[0], sample[list(PRICES)].to_numpy()
        )


def test_stored_forests_are_complete_and_fully_replaced_on_refit(
    spark, odd_dir, tmp_path
):
    nodes = training.fit_forest(spark, odd_dir, tmp_path)
    assert (
        audit_forests(nodes, ["symbol"]).where("trees <> 100 or not sound").count() == 0
    )
    forests = to_sorted_pandas(nodes).groupby("symbol")
    bars = read_clean_bars_pandas(odd_dir).groupby("symbol")
    for (_, forest), (_, symbol_bars) in zip(forests, bars, strict=True):
        for tree in trees_from_nodes(forest):
            assert tree[1][2] == min(512, len(symbol_bars))
            if len(symbol_bars) <= 512:
                assert_tree_matches_sample(tree, symbol_bars[["open"]].to_numpy())

    refitted = training.fit_forest(
        spark, odd_dir, tmp_path, ForestParams(3, 16, seed=5)
    )
    assert set(to_sorted_pandas(refitted).tree_no) == {0, 1, 2}
    store = ForestStore(spark, f"{tmp_path}/forests")
    assert store.features.columns == ("open",)
    assert {row[1:4] for row in store.catalog().collect()} == {(3, 16, 5)}
    assert store.load(version=1).nodes().count() == nodes.count()


def test_only_updated_symbols_are_refitted(spark, odd_dir, tmp_path):
    report = training.refit_updated_symbols(spark, odd_dir, tmp_path)
    bar_counts = run_sql(
        f"""SELECT symbol, count(*) FROM ({REFRESHED_HISTORY_SQL})
        WHERE {IS_CLEAN_SQL} AND symbol IN (SELECT symbol FROM bar_updates) GROUP BY symbol""",
        odd_dir,
    )
    training_sizes = dict(zip(*bar_counts.to_pydict().values()))
    before = load_saved_forests(spark, odd_dir, "main").nodes()
    existing_symbols = set(to_sorted_pandas(before).symbol)
    report_by_symbol = {row.symbol: row for row in report.collect()}
    assert set(report_by_symbol) == existing_symbols | set(training_sizes)
    assert {row.outcome for row in report_by_symbol.values()} == {
        "kept",
        "replaced",
        "added",
    }
    for symbol, n in training_sizes.items():
        outcome = "replaced" if symbol in existing_symbols else "added"
        assert report_by_symbol[symbol][1:5] == (outcome, n, 100, min(512, n))

    after = ForestStore(spark, f"{tmp_path}/forests").load().nodes()
    assert_same_rows(
        *(nodes.where(~nodes.symbol.isin(*training_sizes)) for nodes in (after, before))
    )
    refit_audit = audit_forests(
        after.where(after.symbol.isin(*training_sizes)), ["symbol"]
    )
    assert refit_audit.where("not sound").count() == 0
    assert_same_rows(training.refit_updated_symbols(spark, odd_dir, tmp_path), report)


def test_reloaded_model_labels_unseen_bars(spark, odd_dir, as_on_a_cluster):
    labelled = to_sorted_pandas(training.estimator_fit(spark, odd_dir), "update_id")
    ids = run_sql(
        f"SELECT DISTINCT update_id FROM bar_updates WHERE {IS_CLEAN_SQL}", odd_dir
    )
    assert list(labelled.update_id) == sorted(ids[0].to_pylist())
    history = dict(list(read_clean_bars_pandas(odd_dir).groupby("symbol").open))
    for symbol, rows in labelled.groupby("symbol"):
        if symbol == "NEW":
            assert (
                rows[["avg_path_length", "anomaly_score", "anomaly_label"]]
                .isna()
                .all(axis=None)
            )
        else:
            assert_path_lengths_near_expected(
                rows.avg_path_length, history[symbol], rows.open, 512
            )
            assert_scaled_and_labelled(rows)
