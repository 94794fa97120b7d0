"""Skewed groups are split across tasks without changing results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lonepine.operators import skew
from lonepine.operators.boxes import trim_outliers_iteratively
from lonepine.operators.ordering import first_n_rows, add_row_numbers, aggregate_runs
from lonepine.operators.quantiles import quantiles
from lonepine.session import BROADCAST_BYTES
from tests.support import assert_same_rows, to_sorted_pandas, physical_plan


@pytest.fixture
def lopsided(spark):
    """Return skewed data: key 0 has a third of the rows, null a sixth, and other keys a few each."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 400)
    return spark.range(0, 3000, 1, 12).withColumn("key", key)


def test_flags_only_large_groups_as_skewed(lopsided, small_tasks):
    assert dict(skew.find_skewed_groups(lopsided, ["key"]).collect()) == {0: 7, None: 4}
    assert skew.find_skewed_groups(lopsided, ["id"]) is None


def test_finds_all_skewed_groups_beyond_collect_limit(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "SHORT_LIST", 3)
    skewed_groups = skew.find_skewed_groups(lopsided, ["key"], limit=1)
    assert not skewed_groups.isLocal()
    assert (
        skewed_groups.count()
        == lopsided.groupBy("key").count().where("count > 1").count()
    )


@pytest.mark.parametrize("by", [["id"], []], ids=["distinct rows", "exact copies"])
def test_sharding_splits_hot_key(lopsided, small_tasks, by):
    sharded = skew.shard(
        lopsided, ["key"], skew.find_skewed_groups(lopsided, ["key"]), by
    )
    shard_sizes = sharded.groupBy("key", skew.SHARD).count()
    assert shard_sizes.agg(F.max("count")).first()[0] < 3 * 150


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(lopsided, small_tasks, configure, how):
    lookup_df = lopsided.groupBy("key").count().where("key is null or key % 2 = 0")
    broadcast = skew.skew_aware_join(lopsided, lookup_df, ["key"], how)
    configure({BROADCAST_BYTES: "0"})
    salted = skew.skew_aware_join(lopsided, lookup_df, ["key"], how)
    assert "SortMergeJoin" not in physical_plan(broadcast)
    assert "SortMergeJoin" in physical_plan(salted) and skew.SHARD in physical_plan(
        salted
    )
    assert_same_rows(salted, broadcast)


def test_join_redistributes_hot_key_from_single_partition(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 3000, 1, 1).withColumn("key", F.sign(F.col("id") + 1))
    joined = skew.skew_aware_join(df, df.groupBy("key").count(), ["key"])
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


@pytest.mark.parametrize("slots", [skew.SLOTS, 2], ids=["own slots", "shared slots"])
def test_join_redistributes_hot_keys_beyond_collect_limit(
    spark, as_on_a_cluster, configure, monkeypatch, slots
):
    monkeypatch.setattr(skew, "SHORT_LIST", 1)
    monkeypatch.setattr(skew, "SLOTS", slots)
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 6000, 1, 1).selectExpr("id", "if(id < 5000, id % 5, id) as key")
    int_key_df = df.selectExpr("cast(key as int) as key", "-key as value").distinct()
    joined = skew.skew_aware_join(df, int_key_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    result = to_sorted_pandas(joined, "id")
    assert list(result.id) == list(range(6000)) and (result.value == -result.key).all()
    assert result[result.key < 5].groupby("key").task.nunique().min() > 1


def test_array_sizes_count_towards_broadcast_threshold(spark, configure):
    configure({BROADCAST_BYTES: "1000000"})
    lookup_df = spark.range(20_000).withColumn("zeros", F.array_repeat(F.lit(0.0), 100))
    assert "SortMergeJoin" in physical_plan(
        skew.skew_aware_join(spark.range(5), lookup_df, ["id"])
    )


def test_row_numbers_are_consecutive_across_blocks(lopsided, small_tasks):
    numbered = to_sorted_pandas(add_row_numbers(lopsided, ["key"], ["id"], "seq"), "id")
    assert list(numbered.seq) == list(
        numbered.groupby("key", dropna=False).cumcount() + 1
    )


def test_runs_continue_across_blocks(spark, small_tasks):
    in_run = ~F.col("id").isin(0, 5, 6, 900)
    result = aggregate_runs(
        spark.range(1000), [], ["id"], in_run, F.min("id").alias("start"), F.count("*")
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 4),
        (2, 7, 893),
        (3, 901, 99),
    ]


def test_first_n_rows_limits_before_shuffle_or_numbers_by_block(lopsided, small_tasks):
    assert "Partial" in physical_plan(
        first_n_rows(lopsided, ["key"], ["id"], 5, "place")
    )
    large_n_result = first_n_rows(lopsided, ["key"], ["id"], 1001, "place")
    assert large_n_result.where("key = 0").count() == 1001


@pytest.mark.parametrize("keys", [["group"], []])
def test_quantiles_of_skewed_groups_are_exact(spark, small_tasks, keys):
    rng = np.random.default_rng(0)
    groups = {
        "far outliers": np.append(rng.normal(0, 1e-6, 700), [-1e12, 1e12]),
        "mostly equal": np.append(np.full(600, 3.0), rng.normal(3, 1, 301)),
        "two values": np.repeat([1.0, 2.0], 200),
        "smallest numbers": np.repeat([0.0, 5e-324, 1e-323], 100),
        "small": np.array([1.0, 2.0, 4.0]),
    }
    pdf = pd.concat(pd.DataFrame({"group": name, "x": x}) for name, x in groups.items())
    probabilities = {
        "least": 0.0,
        "low": 0.01,
        "middle": 0.5,
        "high": 0.75,
        "greatest": 1.0,
    }
    result = quantiles(spark.createDataFrame(pdf), keys, ["x"], probabilities).collect()
    assert len(result) == (len(groups) if keys else 1)
    for row in result:
        expected = np.quantile(
            groups[row["group"]] if keys else pdf.x, list(probabilities.values())
        )
        np.testing.assert_allclose(
            [row[name] for name in probabilities], expected, rtol=1e-12
        )


def test_outlier_trimming_is_exact_for_large_heavy_tailed_group(spark, small_tasks):
    values = inliers = np.random.default_rng(0).pareto(0.6, 20_000)
    iterations = 0
    while True:
        q1, q3 = np.quantile(inliers, [0.25, 0.75])
        within_fences = np.abs(inliers - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9
        if within_fences.all():
            break
        inliers = inliers[within_fences]
        iterations = iterations + 1
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    (result,) = trim_outliers_iteratively(df, [], "x").collect()
    assert iterations > 8
    assert tuple(result) == (
        len(values),
        iterations,
        len(inliers),
        inliers.min(),
        inliers.max(),
    )
