"""Find and remove long duplicate substrings with a distributed suffix array.

Suffixes are range-partitioned by prefix using sampled splitters, and each bucket is sorted by
multikey quicksort (see :mod:`lonepine.llm.suffix_sort`). Matching compares the actual bytes, never
hashes.

Partition keys are salted with a hash of the position, so frequent passages do not skew the
buckets. A suffix with the same prefix as a splitter may have matches in another bucket. To find
those, boundary suffixes are deduplicated and sorted again with a longer prefix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lonepine.llm.arrays import (
    offsets_of,
    pack,
    ranges,
    release_memory,
    run_offsets,
    mix64,
    unpack,
)
from lonepine.llm.rows import (
    DOCUMENT_KEY,
    nest_input_row,
    document_key,
    evaluate_once,
    release,
    store,
)
from lonepine.llm.suffix_sort import WINDOWS_PER_STEP, Anchoring, find_repeated_extents
from lonepine.llm.text import binary_array, sliced_batches, to_utf8_buffers
from lonepine.sources.scratch import materialize_in_parent_scope, scratch_scope

SAMPLES_PER_BUCKET = 32
TEXT_BYTES_PER_STEP = 8 << 20

# Caps the number of broadcast splitters. Past this limit, buckets get larger instead.
MAX_BUCKETS = 1 << 20

# With more buckets, shuffle blocks would be too small to compress, so a two-stage shuffle is used.
MOST_DIRECT_BUCKETS = 1 << 14

# (contexts, anchors, places): rows of context bytes, each suffix's index into those rows, and its
# location metadata: the two document keys, the anchor's offset in the document, and the piece's
# byte counts before and from the anchor.
SuffixBatch = tuple[np.ndarray, np.ndarray, np.ndarray]

_SHUFFLE_BLOCK_SCHEMA = "bucket int, places binary, pieces binary"
_BUCKET_RESULT_SCHEMA = "id_key long, text_key long, start long, stop long, text binary"


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, suffixes_per_bucket: int = 64_000
) -> DataFrame:
    """Add a ``repeats`` column of sorted, maximal byte spans (start, stop) of duplicate text.

    A substring of ``min_bytes`` UTF-8 bytes is a duplicate if it also starts at any other position,
    in the same document or another. All occurrences are marked. Null, empty and shorter texts get
    no spans. Duplicate rows count as repeats of each other, and ids may be null or non-unique.
    """
    if not 8 <= min_bytes < WINDOWS_PER_STEP:
        raise ValueError(f"min_bytes must be at least 8 and below {WINDOWS_PER_STEP}")
    texts = docs.select(*document_key(), F.lit(0).cast("long").alias("start"), "text")
    with scratch_scope():
        spans = _find_repeated_spans(texts, min_bytes, suffixes_per_bucket)
        repeats = materialize_in_parent_scope(store(_merge_spans(spans)))
    docs_with_repeats = nest_input_row(docs, *document_key()).join(
        repeats, DOCUMENT_KEY, "left"
    )
    return release(docs_with_repeats, repeats=F.coalesce("repeats", F.array()))


def bytes_outside(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed, even if that splits a character."""
    return _text_outside_spans(text, spans, whole_characters=False).cast("binary")


def text_outside(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` that overlaps a span. Null text stays null."""
    return F.when(F.size(spans) == 0, text).otherwise(
        _text_outside_spans(text, spans, whole_characters=True)
    )


def _text_outside_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(data, start, 1)
                stop = _snap_to_char_boundary(data, stop, -1)
            return F.substring(data, start + 1, stop - start).cast("string")

        starts = F.array_prepend(spans["stop"], 0)
        return F.array_join(
            F.zip_with(
                starts, F.array_append(spans["start"], F.length(data)), extract_gap
            ),
            "",
        )

    return evaluate_once(F.coalesce(text, F.lit("")).cast("binary"), concat_gaps)


def _snap_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest offset in ``direction`` that is not at a UTF-8 continuation byte."""
    candidates = [offset + direction * step for step in range(4)]
    boundaries = [
        F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    ]
    return F.coalesce(*boundaries, offset)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.distinct()
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)))
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("stop").cast("int").alias("stop"),
        )
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return merged.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("repeats"))


def _find_repeated_spans(
    texts: DataFrame, length: int, suffixes_per_bucket: int
) -> DataFrame:
    span_dfs = []
    for prefix_length in sorted(
        {max(8, length // 6), max(8, length - length // 6), length}
    ):
        anchoring = Anchoring(length, prefix_length)
        splitters = _sample_splitters(texts, anchoring, suffixes_per_bucket)
        results = _sort_in_buckets(texts, anchoring, splitters)
        span_dfs.append(results.filter(F.col("text").isNull()))
        texts = results.filter(F.col("text").isNotNull())
        if not len(splitters):
            break
    else:
        # Only single windows remain at the boundaries, at most two per bucket.
        occurrences = F.count("*").over(Window.partitionBy("text"))
        span_dfs.append(
            texts.withColumn("occurrences", occurrences).filter("occurrences > 1")
        )
    return reduce(
        DataFrame.union,
        (spans.select(*DOCUMENT_KEY, "start", "stop") for spans in span_dfs),
    )


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch], anchoring: Anchoring
) -> Iterator[SuffixBatch]:
    for batch in sliced_batches(batches, TEXT_BYTES_PER_STEP):
        batch = _cap_duplicate_rows(batch)
        data, offsets = to_utf8_buffers(batch["text"])
        row_keys = np.stack(
            [batch[name].to_numpy() for name in (*DOCUMENT_KEY, "start")]
        )
        contexts = anchoring.surroundings(data)
        for text_idx, anchor, before, after in anchoring.lots_of_pieces(data, offsets):
            id_key, text_key, start = row_keys[:, text_idx]
            places = np.stack(
                [id_key, text_key, start + anchor - offsets[text_idx], before, after]
            )
            yield contexts, anchor, places


def _cap_duplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per key: duplicates share spans, and two suffice to detect a repeat."""
    keys = [batch[name].to_numpy() for name in (*DOCUMENT_KEY, "start")]
    order = np.lexsort(keys)
    rank_in_group = ranges(0, np.diff(run_offsets(*(key[order] for key in keys))))
    return batch.take(np.sort(order[rank_in_group < 2]))


def _hash_positions(places: np.ndarray) -> np.ndarray:
    id_key, text_key, offset = places[:3].astype(np.uint64)
    return mix64(mix64(mix64(id_key) + text_key) + offset)


def _range_keys(
    contexts: np.ndarray, anchor: np.ndarray, places: np.ndarray, anchoring: Anchoring
) -> np.ndarray:
    """Build each suffix's partition key (prefix plus salt), deterministic across task retries."""
    prefixes = contexts[anchor, anchoring.reach : anchoring.length]
    return np.hstack([prefixes, _hash_positions(places).view(np.uint8).reshape(-1, 8)])


def _sample_splitters(
    texts: DataFrame, anchoring: Anchoring, suffixes_per_bucket: int
) -> np.ndarray:
    """Return sorted bucket boundaries. Spark sorts the sample; only splitters are collected."""
    sample_interval = max(1, suffixes_per_bucket // SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, anchor, places in _iter_suffix_batches(batches, anchoring):
            is_sampled = mix64(_hash_positions(places)) % sample_interval == 0
            keys = _range_keys(
                contexts, anchor[is_sampled], places[:, is_sampled], anchoring
            )
            yield pa.record_batch({"key": pa.array(map(bytes, keys), pa.binary())})

    samples = store(texts.mapInArrow(sample_keys, "key binary"))
    spacing = max(SAMPLES_PER_BUCKET, math.ceil(samples.count() / MAX_BUCKETS))
    numbered = samples.orderBy("key").withColumn(
        "nth", F.monotonically_increasing_id() % spacing
    )
    splitters = sorted(bytes(row.key) for row in numbered.filter("nth = 0").collect())[
        1:
    ]
    return np.frombuffer(b"".join(splitters), np.uint8).reshape(-1, anchoring.lead + 8)


def _sort_in_buckets(
    texts: DataFrame, anchoring: Anchoring, splitters: np.ndarray
) -> DataFrame:
    """Return each bucket's duplicate spans (null ``text``) and boundary pieces (with ``text``)."""
    splitters_bc = texts.sparkSession.sparkContext.broadcast(splitters)
    num_buckets = len(splitters) + 1

    def to_shuffle_blocks(
        df: DataFrame, reader: Callable[..., Iterator[SuffixBatch]], stride: int
    ) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffix_batch in reader(batches, anchoring):
                yield _pack_shuffle_blocks(
                    suffix_batch, anchoring, splitters_bc.value, stride
                )

        return df.mapInArrow(pack_partition, _SHUFFLE_BLOCK_SCHEMA)

    def sort_group(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        result = _sort_bucket(
            blocks, splitters_bc.value[max(0, bucket - 1) : bucket + 1], anchoring
        )
        release_memory()
        return result

    if num_buckets <= MOST_DIRECT_BUCKETS:
        blocks = to_shuffle_blocks(texts, _iter_suffix_batches, 1)
    else:
        stride = math.isqrt(num_buckets)
        relay_partition = F.col("bucket") + F.spark_partition_id() % stride
        coarse_blocks = to_shuffle_blocks(
            texts, _iter_suffix_batches, stride
        ).withColumn("relay", relay_partition)
        blocks = to_shuffle_blocks(
            coarse_blocks.repartitionById(num_buckets, "relay"),
            _iter_relayed_suffix_batches,
            1,
        )
    by_bucket = blocks.repartitionById(num_buckets, "bucket").groupBy("bucket")
    results = store(by_bucket.applyInArrow(sort_group, _BUCKET_RESULT_SCHEMA))
    splitters_bc.destroy()
    return results


def _pack_shuffle_blocks(
    suffix_batch: SuffixBatch, anchoring: Anchoring, splitters: np.ndarray, stride: int
) -> pa.RecordBatch:
    """Pack one compressed block per group of ``stride`` buckets, keyed by its first bucket."""
    contexts, anchor, places = suffix_batch
    key_dtype = f"S{splitters.shape[1]}"
    keys = _range_keys(contexts, anchor, places, anchoring).view(key_dtype).ravel()
    bucket = (
        np.searchsorted(splitters.view(key_dtype).ravel(), keys, "right")
        // stride
        * stride
    )
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, run_offsets(bucket[order])[1:-1])
    pieces = (
        contexts[anchor[group]][anchoring.extent(*places[3:, group])]
        for group in groups
    )
    return pa.record_batch(
        {
            "bucket": pa.array([bucket[group[0]] for group in groups], pa.int32()),
            "places": [pack(places[:, group].ravel()) for group in groups],
            "pieces": [pack(data) for data in pieces],
        }
    )


def _unpack_shuffle_blocks(
    blocks: pa.Table | pa.RecordBatch, anchoring: Anchoring
) -> SuffixBatch:
    places = np.hstack(
        [unpack(p.as_py(), np.int64).reshape(5, -1) for p in blocks["places"]]
    )
    piece_mask = anchoring.extent(*places[3:])
    pieces = np.zeros(piece_mask.shape, np.uint8)
    pieces[piece_mask] = np.concatenate(
        [unpack(p.as_py(), np.uint8) for p in blocks["pieces"]]
    )
    return pieces, np.arange(len(pieces)), places


def _iter_relayed_suffix_batches(
    batches: Iterator[pa.RecordBatch], anchoring: Anchoring
) -> Iterator[SuffixBatch]:
    return (_unpack_shuffle_blocks(blocks, anchoring) for blocks in batches)


def _sort_bucket(
    blocks: pa.Table, boundaries: np.ndarray, anchoring: Anchoring
) -> pa.Table:
    pieces, _, (id_key, text_key, anchor, before, after) = _unpack_shuffle_blocks(
        blocks, anchoring
    )
    match_before, match_after, is_distinct = find_repeated_extents(
        pieces, before, after, anchoring
    )

    prefixes = pieces[:, None, anchoring.reach : anchoring.length]
    on_boundary = is_distinct & (prefixes == boundaries[:, : anchoring.lead]).all(
        axis=2
    ).any(axis=1)
    boundary_bytes = pieces[on_boundary][
        anchoring.extent(before[on_boundary], after[on_boundary])
    ]
    boundary_texts = binary_array(
        boundary_bytes, offsets_of((before + after)[on_boundary])
    ).cast(pa.binary())

    def build_result(
        mask: np.ndarray, start: np.ndarray, stop: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        columns = [column[mask] for column in (id_key, text_key, start, stop)]
        return pa.table([*columns, texts], [*DOCUMENT_KEY, "start", "stop", "text"])

    is_repeated = match_after > 0
    spans = build_result(
        is_repeated,
        anchor - match_before,
        anchor + match_after,
        pa.nulls(is_repeated.sum(), pa.binary()),
    )
    return pa.concat_tables(
        [
            spans,
            build_result(on_boundary, anchor - before, anchor + after, boundary_texts),
        ]
    )
