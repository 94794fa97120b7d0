"""Tables stay readable after interrupted writes, and reruns are idempotent."""

import os
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lonepine.operators.ordering import latest_rows
from lonepine.plans import history, history_sql, nightly, nightly_sql
from lonepine.session import KEPT_VERSIONS
from lonepine.sources import versioned
from lonepine.sources.files import SharedPath
from lonepine.sources.results import ResultFolder
from lonepine.sources.scratch import (
    materialize,
    materialize_in_parent_scope,
    scratch_scope,
    shared_folder,
)
from lonepine.sources.tables import read_table
from lonepine.sources.versioned import PartitionSpec, VersionedTable
from tests.support import assert_matches_sql, assert_same_rows, count_rows_on_disk


def inject_failure(rows):
    return rows.withColumn(
        "v", F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(9)
    )


def make_versioned_rows(spark, start, end, version):
    return spark.range(start, end, 1, 2).withColumn("v", F.lit(version))


def newest(rows):
    return latest_rows(rows, ["id"], ["v"])


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable.create(
        spark, tmp_path, "id bigint, v int", PartitionSpec("hash", "id"), ["id"]
    )
    versioned_table.put(make_versioned_rows(spark, 0, 20, 1))
    return versioned_table


def test_merge_writes_only_changed_rows_and_preserves_history(spark, table, tmp_path):
    for _ in range(2):
        table.merge(
            make_versioned_rows(spark, 5, 6, 2).union(
                make_versioned_rows(spark, 0, 20, 0)
            ),
            newest,
        )
        assert (table.version, count_rows_on_disk(tmp_path)) == (2, 21)
    assert dict(table.read().collect()) == dict.fromkeys(range(20), 1) | {5: 2}
    assert dict(table.read(version=1).collect()) == dict.fromkeys(range(20), 1)


def test_compaction_does_not_restore_deleted_keys(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    table.put(
        make_versioned_rows(spark, 0, 0, 0),
        removed=make_versioned_rows(spark, 10, 20, 0),
    )
    for version in range(2, 6):
        table.put(make_versioned_rows(spark, version, 10, version))
    assert sorted(table.read().collect()) == [(i, min(max(i, 1), 5)) for i in range(10)]


def test_retention_limits_data_directories_of_current_run(
    spark, table, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    configure({KEPT_VERSIONS: "2"})
    previous_run_files = table.read().inputFiles()
    reopened = VersionedTable(spark, tmp_path)
    for version in range(2, 10):
        reopened.put(make_versioned_rows(spark, 0, 20, version))
    assert len(list(tmp_path.glob("data/*"))) <= 8
    assert dict(reopened.read(version=8).collect()) == dict.fromkeys(range(20), 8)
    assert all(
        os.path.exists(path.removeprefix("file://")) for path in previous_run_files
    )


def test_failed_merge_preserves_last_committed_version(spark, table):
    with pytest.raises(Exception, match="stop"):
        table.merge(
            make_versioned_rows(spark, 0, 20, 2),
            lambda rows: inject_failure(newest(rows)),
        )
    assert (table.version, dict(table.read().collect())) == (
        1,
        dict.fromkeys(range(20), 1),
    )
    table.merge(make_versioned_rows(spark, 0, 20, 2), newest)
    assert dict(table.read().collect()) == dict.fromkeys(range(20), 2)


def test_merge_is_idempotent_per_batch_id(spark, table):
    def sum_by_id(rows):
        return rows.groupBy("id").agg(F.sum("v").cast("int").alias("v"))

    for batch_id in (0, 0, 1):
        table.merge(make_versioned_rows(spark, 0, 1, 10), sum_by_id, batch_id)
    assert dict(table.read().collect())[0] == 21


def test_insert_new_skips_existing_keys_and_compacts(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 2)
    for end in (40, 60):
        table.insert_new(make_versioned_rows(spark, 0, end, 2), ["id"])
    assert sorted(table.read().collect()) == [
        (i, 1 if i < 20 else 2) for i in range(60)
    ]
    assert len(table.read().inputFiles()) == 2 * table.layout.buckets


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, tmp_path) / "record.json"
    path.write_json({"first": "é"})
    with pytest.raises(FileExistsError):
        path.write_json({"second": 2})
    assert path.read_json() == {"first": "é"}


def test_results_are_written_atomically_and_reused(spark, tmp_path):
    results = ResultFolder(spark, tmp_path, {"sizes": (1, 2)})
    with pytest.raises(Exception, match="stop"):
        results.table("numbers", lambda: inject_failure(spark.range(8)))
    assert not (tmp_path / "numbers").exists()
    assert results.table("numbers", lambda: spark.range(8)).count() == 8
    resumed = ResultFolder(spark, tmp_path, {"sizes": (1, 2)})
    assert resumed.table("numbers", lambda: pytest.fail("built twice")).count() == 8
    with pytest.raises(ValueError, match="other settings"):
        ResultFolder(spark, tmp_path, {"sizes": (1, 3)})


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        assert materialize(outer_df) is outer_df
        inner_path = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert inner_path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.exists(inner_path)
    assert not os.path.exists(inner_path)
    assert outer_df.count() == 3


def test_materialize_in_parent_scope_persists_until_parent_exits(spark):
    with scratch_scope():
        with scratch_scope():
            result = materialize_in_parent_scope(
                materialize(spark.range(3)).filter("id > 0")
            )
        assert result.count() == 2
    assert not os.path.exists(result.inputFiles()[0].removeprefix("file://"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_history_load_is_idempotent(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "history_files")
    output = f"{tmp_path}/loaded"
    files.filter("file_id < 4").write.parquet(f"{tmp_path}/history_files.parquet")
    for data_dir in (tmp_path, odd_dir, odd_dir):
        loaded = history.history_load(spark, data_dir, output)
    assert_matches_sql(loaded, history_sql.LOADED_BARS_SQL, odd_dir)

    quarantined = (
        VersionedTable(spark, f"{output}/quarantine").read().groupBy("symbol", "reason")
    )
    counts = quarantined.agg(
        F.count("*").alias("lines"), F.count_distinct("file_id").alias("files")
    )
    assert_matches_sql(counts, history_sql.REJECTED_LINE_COUNTS_SQL, odd_dir)
    symbol_bars = history.read_loaded_symbol(spark, output, "HOT")
    assert_same_rows(symbol_bars, loaded.filter("symbol = 'HOT'"))
    assert len({path.split("/")[-2] for path in symbol_bars.inputFiles()}) == 1


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.history_refresh, history_sql.REFRESHED_HISTORY_SQL),
        (nightly.alerts_refresh, nightly_sql.ALERT_OUTCOMES_SQL),
    ],
    ids=["history", "alerts"],
)
def test_refresh_ignores_stale_and_duplicate_updates(
    spark, odd_dir, tmp_path, job, sql
):
    updates = read_table(spark, odd_dir, "bar_updates")
    output = f"{tmp_path}/refreshed"
    for name, predicate in {
        "newer": "day(fetched_at) > 3",
        "older": "day(fetched_at) <= 4",
    }.items():
        shutil.copytree(
            odd_dir, tmp_path / name, ignore=shutil.ignore_patterns("bar_updates.*")
        )
        updates.filter(predicate).write.parquet(
            f"{tmp_path}/{name}/bar_updates.parquet"
        )
        refreshed = job(spark, f"{tmp_path}/{name}", output)
    assert_matches_sql(refreshed, sql, odd_dir)
    rows_written = count_rows_on_disk(output)
    job(spark, odd_dir, output)
    assert count_rows_on_disk(output) == rows_written
    if job is nightly.alerts_refresh:
        changes = VersionedTable(spark, f"{output}/alert_changes").read()
        assert_same_rows(changes, refreshed.filter("outcome <> 'standing'"))
