"""Vectorized text processing on flat byte and word arrays, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lonepine.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    sliding_uint64,
    offsets_of,
    segment_ids_from_lengths,
    ranges,
    release_memory,
    run_offsets,
    mix64,
)

SLICE_BYTES = 1 << 20

ASCII_WHITESPACE = b" \t\n\v\f\r"
LINE_BREAKS = b"\n\r"
ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each, to bound a kernel's working memory."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def sliced_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's ``text`` column holds about ``target_bytes``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    release_memory()


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a kernel that takes an array of texts in an Arrow UDF."""

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield kernel(texts[row_slice])
        release_memory()

    return apply_kernel


@dataclass
class Words:
    """The words in a batch of texts, with ASCII letters lowercased."""

    limbs: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = ASCII_WHITESPACE) -> Words:
        """Split ``texts`` into words on runs of ``separators``."""
        data, offsets = to_utf8_buffers(texts)
        delimited = np.insert(data, offsets, separators[0])
        is_word_byte = translate(
            delimited, bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
        lowercased = translate(delimited, bytes(range(256)).lower())
        return cls(sliding_uint64(lowercased), starts, ends - starts, counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return segment_ids_from_lengths(self.counts)

    def heads(self, width: int) -> np.ndarray:
        """Return the first ``width`` bytes (at most eight) of each word as an integer."""
        return (
            self.limbs[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, width)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads(8)) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            num_extra_limbs = (self.lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, num_extra_limbs)
            byte_offsets = 8 * ranges(1, num_extra_limbs)
            limbs = self.limbs[self.starts[word_idx] + byte_offsets]
            limbs &= _LOW_BYTE_MASKS[
                np.minimum(self.lengths[word_idx] - byte_offsets, 8)
            ]
            limbs = mix64(mix64(limbs) + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA)
            hashes[long_words] += np.add.reduceat(
                limbs, offsets_of(num_extra_limbs)[:-1]
            )
        return mix64(hashes)

    def tally(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as (text index, representative word index, count)."""
        codes = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
        word_idx_by_code = np.empty(len(codes), np.int64)
        word_idx_by_code[codes] = np.arange(len(codes))
        pairs = np.sort(self.owners() << 32 | codes)
        runs = run_offsets(pairs)
        distinct = pairs[runs[:-1]]
        return distinct >> 32, word_idx_by_code[distinct & 0xFFFFFFFF], np.diff(runs)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return make_text_udf(lambda texts: pa.array(Words.of(texts).counts), "long")(text)
