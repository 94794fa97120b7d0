"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, can be read column by column and has a known
size, which is what decides whether it may be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lonepine.sources.files import ScratchFolder, SharedPath

_folder_by_df: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_scopes: ContextVar[tuple[list[ScratchFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lonepine-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/lonepine-{sc.applicationId}"


def output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return the job's output path: ``chosen`` if set, else a new one in the shared directory."""
    return str(chosen) if chosen else f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table once and read it back, truncating the lineage.

    The table is deleted when the application exits, or earlier by a :func:`scratch_scope`.
    """
    return rows if rows in _folder_by_df else _write_scratch_table(rows, rows.write)


def materialize_partitioned(
    rows: DataFrame, column: str, row_group_bytes: int
) -> DataFrame:
    """Materialize ``rows`` partitioned by ``column``, which must be the last column."""
    writer = rows.write.partitionBy(column).option(
        "parquet.block.size", row_group_bytes
    )
    return _write_scratch_table(rows, writer)


def materialize_bucketed(rows: DataFrame, column: str, buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``column``, so joins on it do not shuffle this table.

    Spark reads bucketing metadata only from the catalog, so the table is briefly registered there.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark))
    table_name = folder.name.replace("-", "_")
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.repartition(buckets, column).write.bucketBy(buckets, column)
    writer.saveAsTable(table_name, "parquet", path=str(folder))
    try:
        return _registered(spark.table(table_name), folder)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def get_materialized_path(materialized: DataFrame) -> SharedPath:
    return _folder_by_df[materialized]


def stored_bytes(materialized: DataFrame) -> int:
    return _folder_by_df[materialized].size()


def drop_materialized(materialized: DataFrame) -> None:
    """Delete a table created by :func:`materialize`. It must not be read afterwards."""
    _folder_by_df.pop(materialized).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in this block on exit, so long-running jobs do not leak them."""
    scope_folders: list[ScratchFolder] = []
    token = _scopes.set((*_scopes.get(), scope_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in scope_folders:
            folder.remove()


@contextmanager
def outside_scopes() -> Iterator[None]:
    """Retain tables materialized in this block until they are dropped or the application exits."""
    token = _scopes.set(())
    try:
        yield
    finally:
        _scopes.reset(token)


def materialize_in_parent_scope(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that the table outlives the current :func:`scratch_scope`."""
    stored = materialize(rows)
    *outer_scopes, current_scope = _scopes.get()
    if (folder := _folder_by_df[stored]) in current_scope:
        current_scope.remove(folder)
        if outer_scopes:
            outer_scopes[-1].append(folder)
    return stored


def _write_scratch_table(rows: DataFrame, writer: DataFrameWriter) -> DataFrame:
    spark = rows.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark))
    writer.parquet(str(folder))
    return _registered(spark.read.schema(rows.schema).parquet(str(folder)), folder)


def _registered(stored: DataFrame, folder: ScratchFolder) -> DataFrame:
    folder.remove_at_exit()
    if scopes := _scopes.get():
        scopes[-1].append(folder)
    _folder_by_df[stored] = folder
    return stored
