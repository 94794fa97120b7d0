"""Tests for the jobs that train on a table and label its rows."""

import numpy as np

from lonepine.plans import detection
from lonepine.plans.common_sql import PRICED_TRADES_SQL
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.tables import PRICES
from tests.forest_checks import assert_detection, assert_path_lengths_near_expected
from tests.plain_forest import (
    reference_mean_path_lengths,
    trees_from_nodes,
    path_length_adjustment,
)
from tests.support import read_clean_bars_pandas, to_sorted_pandas, run_sql


def test_global_forest_handles_duplicate_rows(spark, odd_dir, small_tasks):
    labelled = to_sorted_pandas(
        detection.train_and_score(spark, odd_dir), "value", "event_id"
    )
    valid_events_sql = "FROM events WHERE event_type IS NOT NULL AND isfinite(value) ORDER BY value, event_id"
    assert (
        list(labelled.event_id)
        == run_sql(valid_events_sql, odd_dir)["event_id"].to_pylist()
    )
    assert_detection(labelled, ["value"], 512)


def test_each_trade_is_scored_once(spark, odd_dir, as_on_a_cluster):
    labelled = to_sorted_pandas(detection.tick_detection(spark, odd_dir), "tick_id")
    trades = run_sql(f"FROM {PRICED_TRADES_SQL} ORDER BY tick_id", odd_dir)
    assert list(labelled.tick_id) == trades["tick_id"].to_pylist()
    for _, rows in labelled.groupby("symbol"):
        assert_detection(rows, ["price"], 256)


def test_multi_feature_detection_on_ohlc_prices(spark, odd_dir, small_tasks):
    bars = read_clean_bars_pandas(odd_dir)
    labelled = to_sorted_pandas(
        detection.multi_feature_detection(spark, odd_dir), "bar_id"
    )
    assert list(labelled.bar_id) == list(bars.bar_id)
    for _, rows in labelled.join(bars[list(PRICES)]).groupby("symbol"):
        assert_detection(rows, list(PRICES), 512)


def test_malformed_vectors_are_not_scored(spark, odd_dir):
    labelled = to_sorted_pandas(detection.vector_detection(spark, odd_dir), "vec_id")
    assert list(labelled.usable) == [True] * 204 + [False] * 7
    assert labelled.iloc[204:, 2:].isna().all(axis=None)
    vectors = run_sql("SELECT embedding FROM embeddings ORDER BY vec_id", odd_dir)[
        0
    ].to_pylist()
    feature_columns = [str(i) for i in range(64)]
    rows = labelled[:204].assign(
        **dict(zip(feature_columns, np.transpose(vectors[:204])))
    )
    assert_detection(rows, feature_columns, 256)
    assert list(rows.vec_id[rows.anomaly_label == -1]) == [200]


def test_standard_forest_flags_top_one_percent(spark, odd_dir, small_tasks):
    labelled = to_sorted_pandas(
        detection.contamination_labels(spark, odd_dir), "bar_id"
    )
    assert list(labelled.bar_id) == list(read_clean_bars_pandas(odd_dir).bar_id)
    for _, rows in labelled.groupby("symbol"):
        assert_path_lengths_near_expected(
            rows.avg_path_length, rows.open, rows.open, 256, standard=True
        )
        normalizer = path_length_adjustment(min(256, len(rows)), standard=True)
        expected = 2 ** (-rows.avg_path_length / normalizer) if normalizer else 0.5
        np.testing.assert_allclose(rows.anomaly_score, expected)
        np.testing.assert_allclose(rows.cutoff, rows.anomaly_score.quantile(0.99))
        assert list(rows.anomaly_label == -1) == list(rows.anomaly_score > rows.cutoff)


def test_each_refit_uses_inliers_from_previous_round(spark, odd_dir):
    all_rounds = to_sorted_pandas(
        detection.remove_anomalies_and_refit(spark, odd_dir), "bar_id"
    )
    remaining_ids = read_clean_bars_pandas(odd_dir).bar_id
    assert set(all_rounds.round_no) == {1, 2, 3}
    for _, labelled in all_rounds.groupby("round_no"):
        assert list(labelled.bar_id) == list(remaining_ids)
        for _, rows in labelled.groupby("symbol"):
            assert_detection(rows, ["open"], 512)
        remaining_ids = labelled.bar_id[labelled.anomaly_label == 1]


def test_detect_and_compare_writes_consistent_tables(
    spark, odd_dir, small_tasks, tmp_path
):
    scored = to_sorted_pandas(
        detection.detect_and_compare(spark, odd_dir, tmp_path), "bar_id"
    )
    assert list(scored.bar_id) == list(read_clean_bars_pandas(odd_dir).bar_id)
    nodes = to_sorted_pandas(ForestStore(spark, f"{tmp_path}/forests").load().nodes())
    cleaning, agreement, anomalies = (
        to_sorted_pandas(spark.read.parquet(f"{tmp_path}/{name}")).set_index("symbol")
        for name in ("cleaning", "agreement", "anomalies")
    )
    for symbol, rows in scored.groupby("symbol"):
        assert_detection(rows, ["open"], 512)
        saved_trees = trees_from_nodes(nodes[nodes.symbol == symbol])
        np.testing.assert_allclose(
            rows.avg_path_length, reference_mean_path_lengths(saved_trees, rows.open)
        )
        above_cutoff = rows.baseline_score > rows.baseline_score.quantile(0.99)
        assert list(rows.baseline_label == -1) == list(above_cutoff)
        assert (
            agreement.matching[symbol]
            == (rows.anomaly_label == rows.baseline_label).sum()
        )
        assert cleaning.clean_rows[symbol] == len(rows)
    assert cleaning.dropped_rows["NOVOL"] == 9
    for detector, label_column in {
        "main": "anomaly_label",
        "baseline": "baseline_label",
    }.items():
        flagged_ids = anomalies.bar_id[anomalies.detector == detector]
        assert sorted(flagged_ids) == list(scored.bar_id[scored[label_column] == -1])
