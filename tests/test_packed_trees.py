"""Packed trees stay compact, and jobs that save forests unpack them in small batches."""

from contextlib import ExitStack
from functools import partial

import pytest
from pyspark.sql import functions as F

from lonepine import session
from lonepine.ml import IsolationForestModel
from lonepine.operators.forest import model, routes
from lonepine.operators.forest.params import ForestParams
from lonepine.plans.common import OPEN, read_clean_opens, per_symbol_training_set
from lonepine.plans.detection import detect_and_compare
from lonepine.plans.evaluation import ParamGrid, grow_until_stable
from lonepine.plans.tuning import tune_detector
from lonepine.plans.watchlist import watchlist_run
from lonepine.sources.forest_store import ForestStore
from tests.support import SMALL_TASKS_CONF, assert_same_rows

PARAMS = ForestParams(20, 16)
GRID = ParamGrid((20,), (16,))


@pytest.fixture
def small_batches(monkeypatch):
    """Fail any task that unpacks more than a 50-node batch plus one tree at once."""
    original_unpack = model._unpack
    max_nodes = 50 + 2 * PARAMS.sample_size

    def unpack_with_limit(batches, keys):
        for nodes in original_unpack(batches, keys):
            if len(nodes) > max_nodes:
                raise MemoryError(f"{len(nodes)} nodes were unpacked at once")
            yield nodes

    monkeypatch.setitem(vars(model), "NODES_PER_BATCH", 50)
    monkeypatch.setattr(model, "_unpack", unpack_with_limit)


@pytest.fixture
def small_deliveries(monkeypatch):
    """Fail any task that receives an Arrow batch of packed trees well over 1,000 bytes."""
    original_unpack = model._unpack

    def check_batch_size(batch):
        if batch.nbytes > 1_500:
            raise MemoryError(f"{batch.nbytes} bytes of trees arrived at once")
        return batch

    monkeypatch.setitem(vars(session), "SMALL_BATCH_BYTES", 1_000)
    monkeypatch.setattr(
        model,
        "_unpack",
        lambda batches, keys: original_unpack(map(check_batch_size, batches), keys),
    )


@pytest.fixture(scope="module")
def training(spark, odd_dir):
    return per_symbol_training_set(read_clean_opens(spark, odd_dir))


def test_tree_packing_is_compact_and_lossless(training):
    fitted = training.fit(ForestParams(10, 512))
    stored = fitted.stored()
    nodes = fitted.nodes().toArrow()
    assert_same_rows(stored.nodes(), nodes, tolerance=0)
    assert stored.node_bound() == len(nodes)
    assert stored.trees().agg(F.sum(F.length("nodes"))).first()[0] < 12 * len(nodes)


def test_detection_saves_in_small_batches(
    spark, odd_dir, tmp_path, training, small_batches
):
    detect_and_compare(spark, odd_dir, tmp_path, PARAMS)
    saved = ForestStore(spark, f"{tmp_path}/forests").load()
    assert_same_rows(saved.nodes(), training.fit(PARAMS).nodes(), tolerance=0)


def test_watchlist_run_saves_in_small_batches(
    spark, odd_dir, tmp_path, training, small_batches
):
    watchlist_run(spark, odd_dir, tmp_path, ["HOT"], PARAMS, GRID)
    saved = ForestStore(spark, f"{tmp_path}/forests").load()
    expected = training.fit(PARAMS).nodes().filter("symbol = 'HOT'")
    assert_same_rows(saved.nodes(), expected, tolerance=0)


def test_tuning_saves_in_small_batches(
    spark, odd_dir, tmp_path, training, small_batches
):
    tune_detector(spark, odd_dir, tmp_path, GRID)
    saved = IsolationForestModel.load(f"{tmp_path}/model").forests
    assert_same_rows(saved.nodes(), training.fit(PARAMS).nodes(), tolerance=0)


def test_incremental_training_saves_in_small_batches(
    spark, odd_dir, tmp_path, training, small_batches
):
    grow_until_stable(
        spark, odd_dir, tmp_path, ForestParams(10, 16), most_trees=PARAMS.trees
    )
    saved = ForestStore(spark, f"{tmp_path}/forests").load()
    assert_same_rows(saved.nodes(), training.fit(PARAMS).nodes(), tolerance=0)


def test_watchlist_run_limits_arrow_batch_size(
    spark, odd_dir, tmp_path, training, small_deliveries
):
    watchlist_run(spark, odd_dir, tmp_path, ["HOT"], PARAMS, GRID)
    saved = ForestStore(spark, f"{tmp_path}/forests").load()
    expected = training.fit(PARAMS).nodes().filter("symbol = 'HOT'")
    assert_same_rows(saved.nodes(), expected, tolerance=0)


def test_tuning_limits_arrow_batch_size(
    spark, odd_dir, tmp_path, training, small_deliveries
):
    tune_detector(spark, odd_dir, tmp_path, GRID)
    saved = IsolationForestModel.load(f"{tmp_path}/model").forests
    assert_same_rows(saved.nodes(), training.fit(PARAMS).nodes(), tolerance=0)


def test_incremental_training_limits_arrow_batch_size(
    spark, odd_dir, tmp_path, training, small_deliveries
):
    grow_until_stable(
        spark, odd_dir, tmp_path, ForestParams(10, 16), most_trees=PARAMS.trees
    )
    saved = ForestStore(spark, f"{tmp_path}/forests").load()
    assert_same_rows(saved.nodes(), training.fit(PARAMS).nodes(), tolerance=0)


def test_incremental_training_does_not_broadcast_forests_even_with_skew(
    spark, odd_dir, tmp_path, training, configure, monkeypatch
):
    monkeypatch.setattr(
        routes, "in_place", lambda *_: pytest.fail("forests were broadcast")
    )
    train = partial(
        grow_until_stable, step=ForestParams(10, 16), most_trees=PARAMS.trees
    )
    expected_report = train(spark, odd_dir).toArrow()
    configure(SMALL_TASKS_CONF)
    assert_same_rows(train(spark, odd_dir, tmp_path), expected_report)
    saved = ForestStore(spark, f"{tmp_path}/forests").load()
    assert_same_rows(saved.nodes(), training.fit(PARAMS).nodes(), tolerance=0)


@pytest.mark.parametrize("own_limit", [None, "8m"])
def test_batch_limit_is_restored_after_overlapping_and_failed_contexts(
    spark, own_limit
):
    spark = spark.newSession()
    conf_key = session.ARROW_BATCH_BYTES
    if own_limit:
        spark.conf.set(conf_key, own_limit)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session.small_arrow_batches(spark))
        with pytest.raises(OSError), session.small_arrow_batches(spark):
            outer_stack.close()
            assert spark.conf.get(conf_key) == str(session.SMALL_BATCH_BYTES)
            raise OSError("the write failed")
    assert spark.conf.get(conf_key, None) == own_limit
