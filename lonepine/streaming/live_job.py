"""Lifecycle management and sinks for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lonepine.sources.files import SharedPath
from lonepine.sources.results import write_once
from lonepine.sources.scratch import scratch_scope

POLL_INTERVAL = "60 seconds"

# The first micro-batch runs immediately, and this interval is so long that a second never triggers.
MAX_TRIGGER_INTERVAL = "100000 days"


@dataclass(frozen=True)
class StreamingJob:
    """A set of stream writers and a callable that reads their output so far.

    Every run mode resumes from the checkpoint in the job's directory. Each of the ``slow_writers``
    is paired with its own trigger interval.
    """

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    slow_writers: Sequence[tuple[DataStreamWriter, str]] = ()

    def start(self, every: str = POLL_INTERVAL) -> list[StreamingQuery]:
        """Start and return the queries with trigger interval ``every``. They run until stopped."""
        writer_intervals = [
            *((writer, every) for writer in self.writers),
            *self.slow_writers,
        ]
        return [
            writer.trigger(processingTime=interval).start()
            for writer, interval in writer_intervals
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        return self._finish(self._start_all(availableNow=True))

    def step(self) -> DataFrame:
        """Commit exactly one micro-batch per stream, regardless of the backlog, and stop."""
        queries = self._start_all(processingTime=MAX_TRIGGER_INTERVAL)
        return self._finish(queries, lambda query: query.lastProgress is not None)

    def run(self, every: str | None = None) -> DataFrame:
        """Process all available input or, given a trigger interval, run until stopped."""
        return self.catch_up() if every is None else self._finish(self.start(every))

    def _start_all(self, **trigger: str | bool) -> list[StreamingQuery]:
        writers = [*self.writers, *(writer for writer, _ in self.slow_writers)]
        return [writer.trigger(**trigger).start() for writer in writers]

    def _finish(
        self,
        queries: Sequence[StreamingQuery],
        should_stop: Callable[[StreamingQuery], bool] = lambda _: False,
    ) -> DataFrame:
        """Wait for all queries. If one fails, the others are stopped and its error is raised."""
        try:
            while not all(
                [query.awaitTermination(1) or should_stop(query) for query in queries]
            ):
                pass
        finally:
            for query in queries:
                query.stop()
        return self.result()


def for_each_batch(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its id.

    ``handler`` must be idempotent because batches can be replayed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def parquet_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends to a Parquet directory with exactly-once semantics."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}_checkpoint"
    )


def read_parquet_sink(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet sink, returning an empty DataFrame if nothing has been written yet."""
    if not SharedPath(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class BatchLog:
    """An append-only log partitioned by batch id, so replaying a batch is a no-op."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, batch_id: int, build: Callable[[], DataFrame]) -> None:
        write_once(SharedPath(self._spark, f"{self._path}/batch={batch_id}"), build)

    def read(self) -> DataFrame:
        """Read all batches as a single DataFrame."""
        return read_parquet_sink(self._spark, self._path, self._schema).drop("batch")
