"""Test that the streaming scorer picks up retrained forests without reloading unchanged ones."""

import pytest

from lonepine.operators.forest.params import ForestParams
from lonepine.operators.polls import score_batch_normalized
from lonepine.plans.common import OPEN, history_score_ranges, per_symbol_training_set
from lonepine.sources.forest_store import ForestStore
from lonepine.sources.scratch import materialize
from lonepine.streaming.current_forests import CurrentForests
from tests.support import NO_BROADCAST_CONF, assert_same_rows, collect_scan_metrics


@pytest.fixture(scope="module")
def bars(spark):
    return materialize(
        spark.range(600).selectExpr("string(id % 12) symbol", "sin(id) open")
    )


@pytest.fixture
def store(spark, tmp_path):
    return ForestStore(spark, f"{tmp_path}/forests", OPEN)


def train(store, bars, seed):
    forests = per_symbol_training_set(bars).fit(ForestParams(3, 16, seed=seed)).stored()
    store.save(forests, history_score_ranges(bars, forests))


def assert_scores_match_store(current, store, bars):
    ranges = store.catalog().select("symbol", "min_raw_score", "max_raw_score")
    assert_same_rows(
        current.score(bars), score_batch_normalized(bars, store.load(), ranges), 0
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shelved"]
)
def test_refresh_loads_only_retrained_and_new_symbols(store, bars, configure, settings):
    train(store, bars.filter("int(symbol) < 10"), seed=1)
    configure(settings)
    current = CurrentForests(store)
    assert current.refresh() == 1
    base_snapshot = current.settled

    train(store, bars.filter("symbol in ('3', '10')"), seed=2)
    assert current.refresh() == 2 and current.settled is base_snapshot
    retrained = current.retrained
    assert {row.symbol for row in retrained.forests.groups().collect()} == {"3", "10"}
    assert current.refresh() == 2 and current.retrained is retrained
    assert_scores_match_store(current, store, bars)


def test_refresh_reloads_full_store_when_many_symbols_change(store, bars):
    train(store, bars, seed=1)
    current = CurrentForests(store)
    current.refresh()
    train(store, bars.filter("int(symbol) < 4"), seed=2)
    assert current.refresh() == 2
    assert (current.settled.version, current.settled.symbols, current.retrained) == (
        2,
        12,
        None,
    )
    assert_scores_match_store(current, store, bars)

    changed_nodes = store.load(after=1).nodes()
    assert (
        collect_scan_metrics(changed_nodes, "threshold")["rows"]
        == changed_nodes.count()
    )
