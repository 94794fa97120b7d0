"""Spark session setup, concurrent execution and tuning configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.lonepine.rowsPerTask"
BROADCAST_BYTES = "spark.lonepine.broadcastBytes"
TABLE_BUCKETS = "spark.lonepine.tableBuckets"
KEPT_VERSIONS = "spark.lonepine.keptVersions"
PREDICATE_KEYS = "spark.lonepine.predicateKeys"
FOREST_CACHE_BYTES = "spark.lonepine.forestCacheBytes"
STREAM_SALTS = "spark.lonepine.streamSalts"

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 1 << 20

# Maps each session to its number of active small_arrow_batches contexts and its original limit.
_arrow_batch_limits: dict[SparkSession, tuple[int, str | None]] = {}
_arrow_batch_limits_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs do not require them."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("lonepine").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that short stages do not leave executors idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``SMALL_BATCH_BYTES`` within this context.

    By default Spark sends 10,000 rows per batch, or tens of megabytes if each is a packed tree.
    Contexts may overlap; the session's original setting is restored when the last one exits.
    """
    with _arrow_batch_limits_lock:
        ref_count, original_limit = _arrow_batch_limits.get(spark) or (
            0,
            spark.conf.get(ARROW_BATCH_BYTES, None),
        )
        spark.conf.set(ARROW_BATCH_BYTES, SMALL_BATCH_BYTES)
        _arrow_batch_limits[spark] = ref_count + 1, original_limit
    try:
        yield
    finally:
        with _arrow_batch_limits_lock:
            ref_count, original_limit = _arrow_batch_limits.pop(spark)
            if ref_count > 1:
                _arrow_batch_limits[spark] = ref_count - 1, original_limit
            elif original_limit is None:
                spark.conf.unset(ARROW_BATCH_BYTES)
            else:
                spark.conf.set(ARROW_BATCH_BYTES, original_limit)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a lookup table or a set of forests."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def predicate_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to filter with a predicate instead of a join."""
    return int(spark.conf.get(PREDICATE_KEYS, "10000"))


def forest_cache_bytes(spark: SparkSession) -> int:
    """Return each Python worker's forest cache size in bytes; 0 disables worker-side fetching."""
    return int(spark.conf.get(FOREST_CACHE_BYTES, str(128 << 20)))


def stream_salts(spark: SparkSession) -> int:
    """Return the number of salts used to spread each streaming group across scoring tasks."""
    return max(1, int(spark.conf.get(STREAM_SALTS, "8")))


def table_buckets(spark: SparkSession) -> int:
    """Return the number of partitions for a new bucketed table."""
    return int(spark.conf.get(TABLE_BUCKETS, "16"))


def retained_versions(spark: SparkSession) -> int | None:
    """Return the number of table versions to retain, or None to retain all."""
    retention = spark.conf.get(KEPT_VERSIONS, None)
    return max(1, int(retention)) if retention else None
