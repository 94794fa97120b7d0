"""Retraining computes each symbol's score range in the task that fits its forest."""

from lonepine.operators.forest.model import Forests
from lonepine.operators.forest.params import ForestParams
from lonepine.plans.common import (
    OPEN,
    read_clean_bars,
    history_score_ranges,
    per_symbol_training_set,
)
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.tables import stream_table
from lonepine.streaming.retraining import retrain_on_polls
from tests.support import assert_same_rows


def test_retraining_does_not_shuffle_forests(
    spark, odd_dir, tmp_path, monkeypatch, as_on_a_cluster
):
    bars = read_clean_bars(spark, odd_dir)
    params = ForestParams(5, 16)
    fitted = per_symbol_training_set(bars).fit(params)
    ranges = history_score_ranges(bars, fitted)

    def fail_if_called(_):
        raise AssertionError("grown forests were sent to their bars")

    monkeypatch.setattr(Forests, "shipment", fail_if_called)
    store = ForestStore(spark, f"{tmp_path}/forests", OPEN)
    polls = stream_table(spark, odd_dir, "poll_bars")
    retrain_on_polls(polls, bars, store, f"{tmp_path}/trainer", params).catch_up()
    assert store.version == 2
    assert_same_rows(store.load(1).nodes(), fitted.nodes(), tolerance=0)
    assert_same_rows(store.catalog(1).select(*ranges.columns), ranges, tolerance=0)
