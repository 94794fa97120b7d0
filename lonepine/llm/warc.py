"""Write and read web archives (WARC 1.1) through the chunked record table.

Revisit records are identified from each record's last chunk, without shuffling any payload.
Chunks are then partitioned into archives by record rather than by payload, so a heavily duplicated
page causes no skew. Tasks open files through PyArrow, which supports local filesystems, HDFS and
the common object stores.
"""

from __future__ import annotations

import math
import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lonepine.llm import warc_files
from lonepine.llm.chunks import CHUNK_BYTES, DIGEST_STRUCT, split_into_chunks
from lonepine.llm.rows import store
from lonepine.operators.skew import (
    skew_aware_join,
    materialize_small_table,
    split_skewed,
    union_all,
)
from lonepine.session import shuffle_partitions
from lonepine.sources.files import SharedPath
from lonepine.sources.scratch import scratch_scope

# Record metadata columns carried by each chunk, in addition to record_id.
CAPTURE_COLUMNS = ("page_id", "url", "fetched_at", "content_type")

# The standard WARC profile for a record whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A custom header field specific to this library. Other readers ignore it.
PAGE_ID_FIELD = "Page-ID"


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Convert rows of page_id, url and html to a chunked record table with UTF-8 payloads.

    Null HTML is treated as empty. record_id is derived from those three columns; any other columns
    are dropped.
    """
    records = pages.select(
        _record_id("page_id", "url", F.xxhash64("html")).alias("record_id"),
        F.col("page_id").cast("long"),
        "url",
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        F.col("html").alias("payload"),
    )
    return split_into_chunks(records, chunk_bytes)


def write_archives(
    chunks: DataFrame,
    folder: str,
    revisit_min_bytes: int = 0,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Atomically write chunks that have the ``CAPTURE_COLUMNS`` to WARC files in a new folder.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the record with the
    largest page_id is the response and the others are revisits. Null ids sort lowest, and ties go
    to the larger record_id. Each duplicate of an entire record becomes a revisit with a new id.
    A null URL defaults to about:blank and a null timestamp to the current time. Whitespace and
    angle brackets in URLs are percent-encoded. A record keeps its ``http_header`` if it has one,
    and otherwise gets a default 200 OK header.

    Each archive holds up to roughly ``archive_bytes`` of payload. Returns the folder's ``index``:
    each record_id with its archive and the offset and length of its gzip member.
    """
    spark = chunks.sparkSession
    target = SharedPath(chunks.sparkSession, folder)
    if target.exists():
        raise FileExistsError(
            f"{folder} exists; archives are only written to a new folder"
        )
    staging_dir = target.draft()
    with scratch_scope():
        records = store(_distinct_records(chunks))
        total_bytes = records.agg(F.sum("payload_bytes")).first()[0] or 0
        num_archives = max(
            shuffle_partitions(spark), math.ceil(total_bytes / archive_bytes)
        )
        headers = _with_revisits(records, revisit_min_bytes).select(
            "record_id",
            F.lit(-1).alias("chunk_no"),
            F.col("original").isNotNull().alias("ends_early"),
            _format_record_headers().cast("binary").alias("data"),
        )
        sorted_chunks = (
            union_all([headers, *_deduplicate_payload_chunks(chunks, records)])
            .repartition(num_archives, "record_id")
            .sortWithinPartitions("record_id", "chunk_no")
            .drop("chunk_no")
        )
        write_partition = partial(warc_files.write_archive, folder=staging_dir.uri())
        index = store(
            sorted_chunks.mapInArrow(
                write_partition, from_arrow_schema(warc_files.INDEX_SCHEMA)
            )
        )
        index.write.parquet(f"{staging_dir}/index")
    target.adopt(staging_dir)
    return spark.read.parquet(f"{target}/index")


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path`` into a chunked record table.

    In addition to the ``CAPTURE_COLUMNS``, each chunk has its archive, record_type,
    refers_to_record, the raw header and http_header, and a ``problem`` if its record is truncated
    or fails digest verification. The payload is the raw body after the HTTP header. Corrupt data
    between records yields a row with only the archive and the problem; a decompression error also
    skips the rest of that file.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte")
    listing_options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.{warc,warc.gz}",
    }
    paths = spark.read.load(str(path), "binaryFile", **listing_options).select("path")
    read_partition = partial(warc_files.read_archives, chunk_bytes=chunk_bytes)
    chunks = paths.mapInArrow(
        read_partition, from_arrow_schema(warc_files.READ_CHUNK_SCHEMA)
    )

    get_field = partial(header_field, "header")
    record_type = get_field("WARC-Type")
    digest = F.upper(get_field("WARC-Payload-Digest"))
    is_verifiable = (
        F.col("is_last") & (record_type != "revisit") & digest.rlike(r"^SHA1:\w{32}$")
    )
    has_digest_mismatch = is_verifiable & ~digest.endswith(F.col("payload_digest"))
    return chunks.withColumns(
        {
            "record_id": get_field("WARC-Record-ID"),
            "record_type": record_type,
            "refers_to_record": get_field("WARC-Refers-To"),
            "page_id": get_field(PAGE_ID_FIELD).try_cast("long"),
            "url": get_field("WARC-Target-URI"),
            "fetched_at": get_field("WARC-Date").try_cast("timestamp"),
            "content_type": header_field("http_header", "Content-Type"),
            "problem": F.coalesce(
                "problem", F.when(has_digest_mismatch, "digest differs")
            ),
        }
    )


def resolve_revisits(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the size and digest of its full payload.

    A revisit takes both from the record it references, along with that record's page_id as
    ``refers_to``. All three are null if the referenced record is not in ``chunks``.
    """
    record_cols = [
        "record_id",
        "record_type",
        "refers_to_record",
        *CAPTURE_COLUMNS,
        "archive",
        "problem",
    ]
    payload_cols = ["payload_bytes", "payload_digest"]
    records = store(chunks.where("is_last").select(*record_cols, *payload_cols))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).select(*record_cols)
    full_records = records.where(~is_revisit)
    original = F.struct(F.col("page_id").alias("refers_to"), *payload_cols).alias(
        "original"
    )
    originals = (
        full_records.select(F.col("record_id").alias("refers_to_record"), original)
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .groupBy("refers_to_record")
        .agg(F.max("original").alias("original"))
        .select("refers_to_record", "original.*")
    )
    return union_all(
        [
            full_records,
            skew_aware_join(revisits, originals, ["refers_to_record"], "left"),
        ]
    )


def header_field(header: Column | str, name: str) -> Column:
    """Extract a field's first value from a raw header, without angle brackets; null if absent."""
    value = F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.btrim(value, F.lit("<> \t")), F.lit(""))


def _record_id(*cols: Column | str) -> Column:
    """Build a name-based UUID from the given columns, formatted as a URN."""
    digest = F.md5(F.to_json(F.struct(*cols)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _distinct_records(chunks: DataFrame) -> DataFrame:
    fetched_at = F.coalesce("fetched_at", F.current_timestamp())
    last_chunks = chunks.where("is_last").withColumn("fetched_at", fetched_at)
    http_header = F.col("http_header") if "http_header" in chunks.columns else F.lit("")
    record = F.max(
        F.struct(
            *CAPTURE_COLUMNS, *DIGEST_STRUCT.names, http_header.alias("http_header")
        )
    ).alias("record")
    deduplicated = last_chunks.groupBy("record_id").agg(
        record, F.count("*").alias("copies")
    )
    return deduplicated.select("record_id", "record.*", "copies")


def _with_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per copy of each record, with the ``original`` that it revisits, if any.

    The checksum in the join key guards against crafted SHA-1 collisions.
    """
    record_ref = F.struct("page_id", "record_id", "url", "fetched_at")
    originals = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(*DIGEST_STRUCT.names)
        .agg(F.max(record_ref).alias("original"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    unique_id = F.coalesce(
        F.when(F.col("copy") > 1, _record_id("record_id", "copy")), "record_id"
    )
    is_revisit = ~F.col("original.record_id").eqNullSafe(F.col("record_id"))
    return (
        skew_aware_join(records, originals, DIGEST_STRUCT.names, "left")
        .withColumn("original", F.coalesce("original", record_ref))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn("record_id", unique_id)
        .withColumn("original", F.when(is_revisit, F.col("original")))
    )


def _deduplicate_payload_chunks(
    chunks: DataFrame, records: DataFrame
) -> list[DataFrame]:
    """Deduplicate chunks. Only those of duplicated records incur the cost of ``distinct``."""
    duplicate_ids = materialize_small_table(
        records.where("copies > 1").select("record_id")
    )
    payload_chunks = chunks.select("record_id", "chunk_no", "data")
    unique, duplicated = split_skewed(payload_chunks, ["record_id"], duplicate_ids)
    return [unique] if duplicated is None else [unique, duplicated.distinct()]


def _format_record_headers() -> Column:
    """Format the WARC header and HTTP response header that precede a record's payload."""
    original = F.col("original")
    is_revisit = original.isNotNull()
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))
    content_type = F.regexp_replace("content_type", r"[\r\n]", " ")
    default_http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": F.col("payload_bytes")},
    )
    http_header = F.coalesce(F.nullif("http_header", F.lit("")), default_http_header)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id(F.col("record_id")),
        "WARC-Date": _format_warc_date(F.col("fetched_at")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_header) + stored_bytes,
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Target-URI": _escape_uri(F.col("url")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _format_record_id(original["record_id"]),
        "WARC-Refers-To-Date": _format_warc_date(original["fetched_at"]),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _escape_uri(original["url"])),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header from the non-null fields, including the terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _escape_uri(url: Column) -> Column:
    def percent_encode(text: Column, character: str) -> Column:
        return F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))

    return reduce(percent_encode, " \t\r\n<>", F.coalesce(url, F.lit("about:blank")))


def _format_record_id(record_id: Column) -> Column:
    return F.when(
        record_id.isNotNull(), F.concat(F.lit("<"), _escape_uri(record_id), F.lit(">"))
    )


def _format_warc_date(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("second", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))
