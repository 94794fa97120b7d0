"""With forests too large to broadcast, a batch or stream loads only what its symbols need."""

import re
import weakref
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lonepine.ml import BaselineForest, IsolationForest
from lonepine.operators.forest.params import Features, ForestParams
from lonepine.operators.forest.scoring import (
    baseline_paths,
    mean_path,
    score,
    apply_score_specs,
)
from lonepine.operators.forest.shelves import (
    BYTES_PER_ENTRY,
    ForestCache,
    reader_for,
    tasks_can_fetch,
)
from lonepine.operators.forest.training import TrainingSet
from lonepine.session import FOREST_CACHE_BYTES
from lonepine.sources.files import SharedPath
from lonepine.sources.scratch import materialize, get_materialized_path
from lonepine.streaming.live_job import parquet_sink
from tests.support import NO_BROADCAST_CONF, assert_same_rows

OPEN_FEATURES = Features(("open",))
LOAD_MODES = {"fetched by tasks": {}, "read by Spark": {FOREST_CACHE_BYTES: "0"}}
parametrize_load_modes = pytest.mark.parametrize(
    "way", LOAD_MODES.values(), ids=LOAD_MODES
)


@pytest.fixture(scope="module")
def bars(spark):
    """Skewed bars: one symbol has half the rows, one is null, and one has no valid rows."""
    symbol_expr = "if(id % 2 = 0, 'HOT', string(nullif(id % 41, 3))) as symbol"
    return materialize(
        spark.range(3000).selectExpr(
            symbol_expr, "if(symbol = '7', null, sin(id)) open"
        )
    )


@pytest.fixture(scope="module")
def fit(bars):
    training_set = TrainingSet(bars, ["symbol"], OPEN_FEATURES)
    return lambda variant="minmax": training_set.fit(
        ForestParams(10, 32, variant=variant)
    )


def corrupt_forest_files(forests, sparing=None):
    """Make the forest files outside partition ``sparing`` unreadable and return their count."""
    folder = Path(urlparse(get_materialized_path(forests.source).uri()).path)
    target_files = [
        file for file in folder.glob("*/*.parquet") if file.parent.name != sparing
    ]
    for file in target_files:
        file.write_bytes(b"made-up damage")
    return len(target_files)


def run_stream(bars, transform, folder):
    """Stream the bars, assert the hot key is spread across tasks, and return the output and plan."""
    stream = bars.sparkSession.readStream.schema(bars.schema).parquet(
        str(get_materialized_path(bars))
    )
    scored = transform(stream).withColumn("task", F.spark_partition_id())
    query = parquet_sink(scored, f"{folder}/scored").trigger(availableNow=True).start()
    query.awaitTermination()
    result = bars.sparkSession.read.parquet(f"{folder}/scored")
    task_counts = result.filter("symbol = 'HOT'").groupBy("task").count().collect()
    assert (
        len(task_counts) >= 4 and max(row["count"] for row in task_counts) < 0.6 * 1500
    )
    return (
        result.drop("task"),
        query._jsq.explainInternal(False).split("Initial Plan")[0],
    )


@parametrize_load_modes
def test_stream_avoids_forest_shuffle_and_distributes_hot_key(
    spark, bars, fit, tmp_path, configure, way
):
    def apply_both_detectors(df):
        return apply_score_specs(df, mean_path(fit()), baseline_paths(fit("standard")))

    expected = materialize(apply_both_detectors(bars))
    configure(NO_BROADCAST_CONF | way)
    result, plan = run_stream(bars, apply_both_detectors, tmp_path)
    assert_same_rows(result, expected, tolerance=0)
    assert plan.count("Exchange") == (2 if way else 1)
    assert len(re.findall("FileScan.*Bucketed: true", plan)) == (2 if way else 0)
    assert not spark.catalog.listTables(pattern="scratch*")


@pytest.mark.parametrize(
    "kind", [partial(IsolationForest, scaling="train"), BaselineForest]
)
def test_stream_does_not_shuffle_per_symbol_model_statistics(
    bars, tmp_path, configure, kind
):
    configure(NO_BROADCAST_CONF)
    model = kind(groupCols=["symbol"], numTrees=5).fit(bars)
    result, plan = run_stream(bars, model.transform, tmp_path)
    assert_same_rows(result, model.transform(bars), tolerance=0)
    assert plan.count("Exchange") == 2 and plan.count("Bucketed: true") == 1


@parametrize_load_modes
def test_single_symbol_batch_reads_only_its_forest_partition(
    bars, fit, configure, small_tasks, way
):
    batch = bars.filter("symbol = 'HOT'")
    expected = materialize(score(batch, fit()))
    configure(NO_BROADCAST_CONF | way)
    forests = fit().for_many_batches()
    partition_id = batch.select(forests.place()).first()[0].forest_shelf
    assert (
        corrupt_forest_files(forests, sparing=f"forest_shelf={partition_id}")
        == forests.shelves - 1
    )
    assert_same_rows(score(batch, forests), expected, tolerance=0)


def test_worker_caches_forest_after_first_fetch(bars, fit):
    forests = fit().shelved()
    table = (
        bars.filter("symbol = 'HOT'")
        .select("symbol", forests.place().alias("place"))
        .toArrow()
    )
    lookup_args = table, table["place"].combine_chunks()
    ((fetched, _),) = reader_for(forests).groups(*lookup_args)
    corrupt_forest_files(forests)
    ((cached, positions),) = reader_for(forests).groups(*lookup_args)
    assert cached is fetched and fetched.trees == 10 and len(positions) == 1500


def test_worker_keeps_most_cached_forests_packed(bars, fit, configure):
    configure({FOREST_CACHE_BYTES: str(200_000)})
    forests = fit().shelved()
    locations_df = bars.select("symbol", forests.place().alias("place"))
    table = locations_df.filter("place.forest_shelf = 0").toArrow()

    def scan_partition():
        groups = reader_for(forests).groups(table, table["place"].combine_chunks())
        live_forests = weakref.WeakSet()
        for forest in filter(None, (forest for forest, _ in groups)):
            live_forests.add(forest)
            assert len(live_forests) == 1
            yield forest.nodes

    fetched = list(scan_partition())
    corrupt_forest_files(forests)
    assert len(fetched) >= 5 and list(scan_partition()) == fetched


def test_cache_evicts_least_recently_used_entry():
    cache = ForestCache()
    max_bytes = 3 * BYTES_PER_ENTRY
    for key in "abc":
        cache.add(key, None, max_bytes)
    cache.get("a")
    cache.add("d", None, max_bytes)
    assert [key in cache for key in "abcd"] == [True, False, True, True]
    assert cache.held_bytes == max_bytes


def test_tasks_cannot_fetch_from_spark_only_filesystem(spark, monkeypatch):
    assert tasks_can_fetch(spark)
    monkeypatch.setattr(SharedPath, "uri", lambda _: "madeupfs://cluster/scratch")
    assert not tasks_can_fetch(spark)
