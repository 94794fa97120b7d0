"""Chunked record table, which stores payloads of any size as rows of bounded size.

A record's rows share its ``record_id`` and are numbered from 0 in ``chunk_no``. Along with its
``data``, each row has the cumulative ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and
``checksum`` (CRC-32) through the end of that chunk. The ``is_last`` row therefore describes the
whole payload, which can be measured, compared or verified without loading all of it into memory.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lonepine.llm.rows import nest_input_row, limit_arrow_batches, release
from lonepine.operators.skew import spread

CHUNK_BYTES = 1 << 20

DIGEST_STRUCT = pa.struct(
    {"payload_bytes": pa.int64(), "payload_digest": pa.string(), "checksum": pa.int64()}
)


class RunningDigest:
    """Incrementally compute the ``DIGEST_STRUCT`` fields of a payload."""

    def __init__(self):
        self._bytes = 0
        self._sha1 = hashlib.sha1()
        self._checksum = 0

    def add(self, data: bytes | memoryview) -> dict[str, Any]:
        self._sha1.update(data)
        self._bytes, self._checksum = self._bytes + len(data), zlib.crc32(
            data, self._checksum
        )
        digest = b32encode(self._sha1.digest()).decode()
        return {
            "payload_bytes": self._bytes,
            "payload_digest": digest,
            "checksum": self._checksum,
        }


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each row's text or binary ``payload`` into chunks, preserving the other columns.

    A null or empty payload produces one empty chunk.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte")
    limit_arrow_batches(records.sparkSession)

    def compute_digests(payload: pa.Scalar) -> list[dict[str, Any]]:
        data = memoryview(payload.as_buffer())
        digest = RunningDigest()
        starts = range(0, len(data) or 1, chunk_bytes)
        return [digest.add(data[start : start + chunk_bytes]) for start in starts]

    @F.arrow_udf(from_arrow_type(pa.list_(DIGEST_STRUCT)))
    def running_digests(payloads: pa.Array) -> pa.Array:
        return pa.array(map(compute_digests, payloads), pa.list_(DIGEST_STRUCT))

    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")
    last_chunk_no = F.floor(
        (F.greatest(F.length("payload"), F.lit(1)) - 1) / chunk_bytes
    ).cast("int")
    # Compute data and digests independently so column pruning can skip whichever is unused.
    chunks = (
        nest_input_row(records, payload)
        .withColumn("row", F.col("row").withField("payload", F.lit(0)))
        .withColumns({"digests": running_digests("payload"), "last": last_chunk_no})
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last")))
    )
    chunk_no = F.col("chunk_no")
    return release(
        chunks,
        chunk_no=chunk_no,
        is_last=chunk_no == F.col("last"),
        data=F.substring("payload", chunk_no * chunk_bytes + 1, F.lit(chunk_bytes)),
        **{name: F.col("digests")[chunk_no][name] for name in DIGEST_STRUCT.names},
    ).drop("payload")


def with_running_digests(chunks: DataFrame) -> DataFrame:
    """Add running digests to already chunked rows of record_id, chunk_no and data.

    SHA-1 is sequential, so each record streams through a single task in chunk order. Null data is
    treated as empty.
    """
    limit_arrow_batches(chunks.sparkSession)

    def append_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id, digest = None, RunningDigest()
        for batch in batches:
            digests = []
            for record_id, data in zip(batch["record_id"].to_pylist(), batch["data"]):
                if record_id != current_id:
                    current_id, digest = record_id, RunningDigest()
                digests.append(digest.add(data.as_py() or b""))
            columns = [*batch.columns, *pa.array(digests, DIGEST_STRUCT).flatten()]
            yield pa.record_batch(columns, [*batch.column_names, *DIGEST_STRUCT.names])

    partitioned = spread(chunks.drop(*DIGEST_STRUCT.names), ["record_id"])
    schema = partitioned.schema.toNullable()
    for field in from_arrow_type(DIGEST_STRUCT):
        schema.add(field)
    return partitioned.sortWithinPartitions("record_id", "chunk_no").mapInArrow(
        append_digests, schema
    )
