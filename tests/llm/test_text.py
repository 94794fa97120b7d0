"""Tests for the array kernels shared by the operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lonepine.llm.arrays import bounded_slices, dense_ranks, pack, unpack
from lonepine.llm.text import Words

TEXTS = st.lists(st.none() | st.text("aAbé\0 \n\v ", max_size=60), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    all_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes()
    assert list(words.counts) == [len(doc_words) for doc_words in expected]
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))
    word_counts = {
        (doc_idx, all_words[word_idx]): count
        for doc_idx, word_idx, count in zip(*words.tally(hashes))
    }
    assert word_counts == Counter(
        (n, word) for n, doc_words in enumerate(expected) for word in doc_words
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert list(unpack(pack(np.array(values, np.int64)), np.int64)) == values


@given(st.lists(st.integers(0, 20)))
def test_bounded_slices_cover_input_within_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in bounded_slices(np.array(sizes, int), 10)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_dense_ranks_are_exact_for_hashes_differing_only_in_low_bits(values):
    assert list(dense_ranks(np.array(values, np.uint64))) == [
        *map(sorted(set(values)).index, values)
    ]
