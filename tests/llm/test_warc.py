"""Tests for WARC archives using round trips and direct file reads. All pages are synthetic."""

import gzip
import io
import re
import tracemalloc
import zlib
from base64 import b32encode
from hashlib import sha1
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lonepine.llm import queries, warc, warc_files
from lonepine.llm.chunks import split_into_chunks, with_running_digests
from tests.llm.corpora import sorted_rows, generate_text
from tests.support import physical_plan, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"

# Injected into a page body and a URL to mimic the start of another record.
INJECTED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nPage-ID: 0\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (9, "http://example.com/b", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "http://example.com/é 😀", "é😀" * 5000),
    (3, f"http://example.com/{INJECTED_WARC_HEADER}", INJECTED_WARC_HEADER),
    (4, "", None),
    (-5, None, ""),
    (6, "http://example.com/c", "one"),
    (6, "http://example.com/c", "other"),
    *[(7, "http://example.com/d", generate_text(1))] * 3,
]


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def expected_records(pages, min_bytes=0):
    sorted_pages = sorted(
        pages, key=lambda page: (page[0] is not None, page[0] or 0), reverse=True
    )
    responses, records = {}, []
    for page_id, _, html in sorted_pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", responses[payload])
            if payload in responses
            else ("response", None)
        )
        records.append((page_id, len(payload), digest(payload), *type_and_ref))
        if len(payload) >= min_bytes:
            responses.setdefault(payload, page_id)
    return sorted_rows(records)


def read_back(spark, folder):
    records_df = warc.resolve_revisits(warc.read_archives(spark, folder))
    assert records_df.filter("problem is not null").count() == 0
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sorted_rows(records_df.select(*columns).collect())


def record(page_id, block, extra_headers=""):
    """Build a raw WARC record as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nPage-ID: {page_id}\r\n{extra_headers}"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_chunks_have_cumulative_digests(spark):
    payloads = [("a", "abcdé"), ("b", None), ("c", "xyz")]
    payloads_df = spark.createDataFrame(payloads, ["record_id", "payload"])
    chunks_df = split_into_chunks(
        payloads_df.selectExpr("*", "7 as last", "8 as data"), 3
    )
    prefixes = [
        ("a", 0, False, b"abc"),
        ("a", 1, True, "abcdé".encode()),
        ("b", 0, True, b""),
    ]
    expected = [
        (
            record_id,
            7,
            n,
            is_last,
            prefix[3 * n :],
            len(prefix),
            digest(prefix),
            zlib.crc32(prefix),
        )
        for record_id, n, is_last, prefix in [*prefixes, ("c", 0, True, b"xyz")]
    ]
    assert sorted(chunks_df.collect()) == expected
    assert (
        sorted(with_running_digests(chunks_df.orderBy(F.desc("chunk_no"))).collect())
        == expected
    )
    assert "ArrowEvalPython" not in physical_plan(chunks_df.select("record_id", "data"))


def test_edge_case_pages_round_trip_as_valid_warc(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).selectExpr(
        "*", "1 as record_id", "2 as data"
    )
    fetched_at = F.lit("2024-03-10T02:30:00Z").cast("timestamp")
    chunks_df = warc.chunk_pages(pages_df, 100).withColumn("fetched_at", fetched_at)
    index_rows = warc.write_archives(chunks_df, tmp_path / "a b").collect()
    assert read_back(spark, tmp_path / "a b") == expected_records(EDGE_CASE_PAGES)

    payloads = []
    for record_id, archive, offset, length in index_rows:
        member = gzip.decompress(
            (tmp_path / "a b" / archive).read_bytes()[offset:][:length]
        )
        header, block = member.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Record-ID"] == f"<{record_id}>"
        assert re.fullmatch(r"urn:uuid:\w{8}-\w{4}-3\w{3}-8\w{3}-\w{12}", record_id)
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Date"] == "2024-03-10T02:30:00Z"
        payload = block[:-4].split(b"\r\n\r\n", 1)[1]
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
            payloads.append(payload.decode())
        else:
            assert not payload and fields["WARC-Profile"] == warc.REVISIT_PROFILE
    assert sorted(payloads) == sorted({html or "" for _, _, html in EDGE_CASE_PAGES})
    assert len({row.record_id for row in index_rows}) == len(EDGE_CASE_PAGES)
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, tmp_path / "a b")


def test_small_payloads_skip_dedup_and_duplicates_do_not_skew_archives(
    spark, tmp_path, as_on_a_cluster
):
    pages = [
        (n, "http://example.com", "a common page" if n % 3 else "tiny")
        for n in range(600)
    ]
    chunks_df = warc.chunk_pages(spark.createDataFrame(pages, PAGE_SCHEMA))
    index_df = warc.write_archives(
        chunks_df, tmp_path / "out", revisit_min_bytes=len("a common page")
    )
    assert read_back(spark, tmp_path / "out") == expected_records(
        pages, len("a common page")
    )
    assert (
        max(row["count"] for row in index_df.groupBy("archive").count().collect()) < 120
    )


def test_chunked_record_round_trips_without_reassembly(spark, tmp_path):
    input_df = spark.range(0, 300, 1, 4).selectExpr(
        "'urn:example:film' as record_id",
        "int(id) as chunk_no",
        "id = 299 as is_last",
        "binary(repeat(string(id), 9000)) as data",
        "1L as page_id",
        "'http://example.com/film' as url",
        "now() as fetched_at",
        "'video/mp4' as content_type",
    )
    http_header = "HTTP/1.1 206 Partial Content\r\nContent-Type: video/mp4\r\n\r\n"
    input_df = with_running_digests(
        input_df.withColumn("http_header", F.lit(http_header))
    )
    warc.write_archives(input_df, tmp_path / "first")
    chunks_df = warc.read_archives(spark, tmp_path / "first", chunk_bytes=50_000)
    max_sizes_df = chunks_df.groupBy("content_type").agg(F.max(F.length("data")))
    assert max_sizes_df.collect() == [("video/mp4", 50_000)]
    warc.write_archives(chunks_df, tmp_path / "second")
    full_payload = "".join(str(n) * 9000 for n in range(300))
    assert read_back(spark, tmp_path / "second") == expected_records(
        [(1, None, full_payload)]
    )
    assert (
        warc.read_archives(spark, tmp_path / "second").first().http_header
        == http_header
    )


def test_reader_streams_large_record_with_bounded_memory():
    archive = io.BytesIO(gzip.compress(record(1, bytes(64 << 20)), 1))
    tracemalloc.start()
    sizes = [
        row["payload_bytes"]
        for row in warc_files.read_records(gzip.open(archive), 1 << 18)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == 64 << 20 and peak < 4 << 20


def test_corruption_is_reported_without_losing_valid_records(spark, tmp_path):
    # Synthetic archives, deliberately corrupted for this test.
    bad_digest_record = record(3, b"x", f"WARC-Payload-Digest: sha1:{digest(b'y')}\r\n")
    missing_length_record = b"WARC/1.0\r\nPage-ID: 4\r\n\r\nblock\r\n"
    uncompressed = (
        record(1, b"a")
        + b"junk\nmore junk\n"
        + record(2, b"")
        + bad_digest_record
        + missing_length_record
    )
    (tmp_path / "plain.warc").write_bytes(uncompressed + record(5, b"0123456789")[:-9])
    members = [gzip.compress(record(n, generate_text(n).encode())) for n in (6, 7)]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-50])
    records_df = warc.resolve_revisits(warc.read_archives(spark, tmp_path))
    assert sorted_rows(
        records_df.select("page_id", "problem").collect()
    ) == sorted_rows(
        [
            (1, None),
            (None, "bytes outside any record"),
            (2, None),
            (3, "digest differs"),
        ]
        + [
            (4, "no content length"),
            (5, "cut off"),
            (6, None),
            (None, "damaged compression"),
        ]
    )


def test_task_retry_after_failure_leaves_one_complete_archive(tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc_files.TaskContext, "get", lambda: Mock(partitionId=lambda: 3)
    )
    batch = pa.record_batch(
        {"record_id": ["a"], "ends_early": [False], "data": [b"record"]}
    )

    def yield_then_fail():
        yield batch
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up failure"):
        list(warc_files.write_archive(yield_then_fail(), tmp_path.as_uri()))
    assert not list(tmp_path.glob("*.warc.gz"))
    for _ in range(2):
        list(warc_files.write_archive(iter([batch]), tmp_path.as_uri()))
    (archive,), (_,) = tmp_path.glob("*.warc.gz"), tmp_path.glob("_attempt-*")
    assert gzip.decompress(archive.read_bytes()) == b"record\r\n\r\n"


def test_job_archives_every_page(spark, sample_dir):
    pages = run_sql("SELECT page_id, url, html FROM pages", sample_dir).to_pylist()
    actual = queries.archived_pages(spark, sample_dir).collect()
    assert sorted_rows(actual) == expected_records([[*page.values()] for page in pages])


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, tmp_path).count() == 0
