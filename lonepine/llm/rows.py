"""Shared DataFrame helpers for corpus operators: keys, passthrough columns, folds and labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lonepine.sources.scratch import materialize

DOCUMENT_KEY = ["id_key", "text_key"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps each session with active writes to (write count, original shuffle cleanup setting).
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = Lock()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit off-heap memory, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 6 << 20)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark delete its shuffle files immediately.

    Shuffle files can be as large as the corpus, so cleanup cannot wait for garbage collection.
    """
    limit_arrow_batches(df.sparkSession)
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def document_key() -> list[Column]:
    """Return a join key of two non-null longs that identifies a text despite null or duplicate IDs."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
    ]


def nest_input_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def release(carried: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`nest_input_row` and add ``results``, replacing input columns of the same name."""
    passthrough_cols = [
        name
        for name in carried.schema["row"].dataType.names
        if name.lower() not in results
    ]
    results_struct = F.struct(
        *(result.alias(name) for name, result in results.items())
    ).alias("results")
    return carried.select("row", results_struct).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "results.*"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is read in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` is in ``fold``, by CRC-32 of its string form. Nulls are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null IDs and IDs with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return label_ranges.filter("low = high").select(
        "doc_id", F.col("low").cast("int").alias("label")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The setting is session-wide, so the last thread to exit restores it."""
    with _active_writes_lock:
        num_writes, original_setting = _active_writes.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP))
        )
        _active_writes[spark] = num_writes + 1, original_setting
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            num_writes, original_setting = _active_writes.pop(spark)
            if num_writes > 1:
                _active_writes[spark] = num_writes - 1, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)
