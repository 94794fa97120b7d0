"""The history refresh keeps shuffling to a minimum."""

import re

import pytest
from pyspark.sql import functions as F

from lonepine.operators.bars import normalize_bar_versions, current_versions
from lonepine.operators.ordering import repartition_by_day_blocks
from lonepine.plans import history
from lonepine.session import ROWS_PER_TASK
from lonepine.sources.tables import read_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    to_sorted_pandas,
    count_shuffled_rows,
)


def test_initial_load_shuffles_bars_once(spark, odd_dir, write_plans):
    history.history_refresh(spark, odd_dir)
    (load_plan,) = (
        plan for plan in write_plans if "daily_bars" in plan and "dividends" in plan
    )
    assert load_plan.count(" Exchange ") == 1


def test_merge_prunes_stored_price_columns(spark, odd_dir, write_plans):
    history.history_refresh(spark, odd_dir)
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*_removed.*)>", "\n".join(write_plans)
    )
    assert "update_id" in read_schema and "double" not in read_schema


def test_read_shuffles_only_updated_year_partitions(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONF)
    df = spark.range(100).selectExpr(
        "id", "timestamp_seconds(id % 10 * 4e7) as ts", "1 as v"
    )
    table = VersionedTable.create(
        spark, tmp_path, df.schema, PartitionSpec("year", "ts"), ["id", "ts"]
    )
    table.put(df)
    table.put(df.where("id = 3").withColumn("v", F.lit(2)), removed=df.where("id = 13"))
    expected = {row_id: 1 for row_id in range(100) if row_id != 13} | {3: 2}
    assert sorted(table.read().select("id", "v").collect()) == sorted(expected.items())
    assert 0 < count_shuffled_rows(table.read()) <= 12


def test_day_block_partitions_are_balanced_and_disjoint(spark, small_tasks):
    df = spark.range(3000).selectExpr("timestamp_seconds((id - 500) * 8640) as ts")
    by_partition = repartition_by_day_blocks(df, "ts").groupBy(
        F.spark_partition_id().alias("task")
    )
    stats = to_sorted_pandas(
        by_partition.agg(F.count("*").alias("n"), F.min("ts"), F.max("ts")), "task"
    )
    assert list(stats.n) == pytest.approx([150] * 20, abs=10) and stats.n.sum() == 3000
    assert (stats["max(ts)"].values[:-1] < stats["min(ts)"].values[1:]).all()


def test_day_block_partitioning_is_skipped_for_skewed_day(spark, small_tasks):
    df = spark.range(3000).selectExpr("timestamp_seconds(least(id, 2400) * 8640) as ts")
    assert repartition_by_day_blocks(df, "ts") is None


@pytest.mark.parametrize(
    ("empty", "task_rows"),
    [(None, "150"), (None, "5"), ("daily_bars", "150"), ("bar_updates", "150")],
)
def test_handles_null_keys_duplicates_and_empty_tables(
    spark, odd_dir, tmp_path, configure, empty, task_rows
):
    configure({ROWS_PER_TASK: task_rows})
    versions = []
    for name in ("daily_bars", "bar_updates"):
        df = read_table(spark, odd_dir, name).where(F.lit(name != empty))
        if name == "daily_bars":
            df = df.withColumn("ts", F.when(F.col("bar_id") % 50 != 0, F.col("ts")))
        df = df.withColumn("symbol", F.nullif("symbol", F.lit("CALM")))
        df.union(df).write.parquet(f"{tmp_path}/{name}.parquet")
        versions.append(normalize_bar_versions(df))
    history.history_refresh(spark, tmp_path, tmp_path / "out")
    stored_df = VersionedTable(spark, tmp_path / "out/history").read()
    assert_same_rows(
        stored_df, current_versions(versions[0].union(versions[1])), tolerance=0
    )
