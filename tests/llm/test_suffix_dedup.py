"""Tests for substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lonepine.llm import suffix_dedup, suffix_sort
from lonepine.llm.arrays import offsets_of
from lonepine.llm.rows import document_key
from lonepine.llm.suffix_dedup import bytes_outside, find_repeats, text_outside
from lonepine.llm.suffix_sort import (
    Anchoring,
    find_repeated_extents,
    multikey_quicksort,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)


def duplicate_byte_masks(texts, length):
    """Return a mask per text marking the bytes covered by a window that occurs more than once."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = True
    return masks


def assert_dedup_matches_brute_force(spark, rows, min_bytes, bucket_size):
    texts = [(row[1] or "").encode() for row in rows]
    expected = []
    for (doc_id, text, _), data, mask in zip(
        rows, texts, duplicate_byte_masks(texts, min_bytes)
    ):
        offsets = offsets_of(
            np.array([len(character.encode()) for character in text or ""], int)
        )
        deduped_text = text and "".join(
            c
            for c, start, stop in zip(text, offsets, offsets[1:])
            if not mask[start:stop].any()
        )
        num_spans = int(np.sum(np.diff(mask.astype(int), prepend=0) == 1))
        expected.append(
            (
                doc_id,
                np.frombuffer(data, np.uint8)[~mask].tobytes(),
                deduped_text,
                num_spans,
                "kept",
            )
        )
    repeats_df = find_repeats(documents(spark, rows), min_bytes, bucket_size)
    deduped_cols = [
        remove_spans(F.col("text"), F.col("repeats"))
        for remove_spans in (bytes_outside, text_outside)
    ]
    actual = repeats_df.select(
        "doc_id", *deduped_cols, F.size("repeats"), "start"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=3, max_size=3), min_size=1, max_size=60
    )
)
def test_multikey_quicksort_sorts_lexicographically(rows):
    keys = np.array(rows, np.uint64)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("a\0", min_size=12, max_size=70), min_size=1, max_size=8),
    st.integers(8, 12),
)
def test_finds_all_repeated_windows_in_single_bucket(strings, lead):
    texts = [string.encode() for string in strings]
    anchoring = Anchoring(12, lead)
    data = np.frombuffer(b"".join(texts), np.uint8)
    _, anchor, before, after = anchoring.pieces(
        data, offsets_of(np.array([*map(len, texts)]))
    )
    segments = anchoring.surroundings(data)[anchor] * anchoring.extent(before, after)
    left_extents, right_extents, _ = find_repeated_extents(
        segments, before, after, anchoring
    )
    mask = np.zeros(len(data), bool)
    for start, stop in zip(anchor - left_extents, anchor + right_extents):
        mask[start:stop] = True
    assert list(mask) == list(np.concatenate(duplicate_byte_masks(texts, 12)))


def test_handles_shared_passages_duplicates_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "BYTES_PER_LOT", 40_000)
    monkeypatch.setattr(suffix_sort, "PIECES_PER_LOT", 700)
    passage = generate_text(0, 120).replace("é", "e")
    rows = [
        (n, f"{generate_text(n)}<{passage[n : 2 * n + 195]}>{generate_text(-n)}", "a")
        for n in range(1, 12)
    ]
    rows += [
        (20, passage, "a"),
        (21, generate_text(21, 40) * 2, "a"),
        (22, generate_text(22, 7000), "a"),
    ]
    rows += [(23, apply_random_edits(generate_text(22, 7000), 150, 1), "a")]
    assert_dedup_matches_brute_force(spark, rows + make_edge_case_rows(), 200, 2000)


@pytest.mark.parametrize(
    ("length", "direct"), [(8, 4), (30, 1000)], ids=["relayed", "direct"]
)
def test_finds_matches_across_small_bucket_boundaries(
    spark, monkeypatch, length, direct
):
    monkeypatch.setattr(suffix_dedup, "MOST_DIRECT_BUCKETS", direct)
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé\0", k=rng.randrange(120))) for _ in range(20)]
    texts += [text[:20] + texts[1][rng.randrange(20) :] for text in texts]
    assert_dedup_matches_brute_force(
        spark,
        [(n, text, None) for n, text in enumerate(texts)],
        length,
        32 if length > 8 else 128,
    )


def test_passage_shared_by_all_documents_is_distributed_across_buckets(spark):
    docs_df = spark.range(600).select(
        F.col("id").alias("doc_id"),
        F.lit(generate_text(1, 200)[:190] + "." * 10).alias("text"),
    )
    keyed_df = docs_df.select(
        *document_key(), F.lit(0).cast("long").alias("start"), "text"
    )
    splitters = suffix_dedup._sample_splitters(keyed_df, Anchoring(200, 33), 32)
    assert len(splitters) > 8 * len(np.unique(splitters[:, :33], axis=0))


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert find_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(documents(spark, []), 4)
