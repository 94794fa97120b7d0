"""Task-local kernels for token alignment: split two tokenizations into windows and align them.

An anchor is a byte offset at which both tokenizers begin a token with a space. No token crosses
an anchor, so the window between two anchors can be aligned from its ids alone. Most windows are
single words, and each distinct pair of id tuples in a block is aligned only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lonepine.llm.arrays import offsets_of, pack, ranges, unpack
from lonepine.llm.text import binary_array, to_utf8_buffers

# The id -1 as bytes, used to separate the two id tuples in a window's key.
_TUPLE_DELIMITER = pa.scalar(b"\xff" * 4, pa.large_binary())

# Id prefixes in a serialized group: "," continues a list, ";" starts A's ids, "|" starts B's ids.
_SEPARATORS = (",", ";", "|")

PACKED_COLUMNS = ("windows", "codes", "ids_a", "lengths_a", "ids_b", "lengths_b")


@dataclass(frozen=True)
class TokenSequences:
    """Token id sequences from one tokenizer, stored as a flat array with offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, sequences: list[np.ndarray], spellings: pa.Array) -> TokenSequences:
        ids = np.concatenate(sequences).astype(np.int32)
        return cls(
            ids, offsets_of([len(sequence) for sequence in sequences]), spellings
        )

    def spelled(self) -> pa.Array:
        """Decode each sequence by concatenating its tokens' bytes."""
        data, starts = to_utf8_buffers(self.spellings.take(self.ids))
        return binary_array(data, starts[self.offsets])

    def starts(self) -> np.ndarray:
        """Return each token's starting byte offset, followed by the last token's end offset."""
        return offsets_of(pc.binary_length(self.spellings).to_numpy()[self.ids])

    def take(
        self, indices: np.ndarray, mask: np.ndarray | bool = True
    ) -> TokenSequences:
        """Select the sequences at ``indices``, leaving them empty where ``mask`` is false."""
        lengths = np.diff(self.offsets)[indices] * mask
        ids = self.ids[ranges(self.offsets[indices], lengths)]
        return TokenSequences(ids, offsets_of(lengths), self.spellings)


@dataclass(frozen=True)
class WindowedTexts:
    """Dictionary-encoded texts: ``offsets`` splits ``codes``, which index windows in ``a``/``b``."""

    offsets: np.ndarray
    codes: np.ndarray
    a: TokenSequences
    b: TokenSequences

    @classmethod
    def cut(cls, a: TokenSequences, b: TokenSequences) -> WindowedTexts:
        """Split two tokenizations of the same texts into windows.

        Each text must be empty or begin with a space.
        """
        candidates = [_find_space_prefixed_tokens(side) for side in (a, b)]
        side_counts = np.zeros(candidates[0][1][-1] + 1, np.uint8)
        for _, starts in candidates:
            side_counts[starts] += 1
        windows = [
            TokenSequences(
                side.ids, token_idx[side_counts[starts] == 2], side.spellings
            )
            for side, (token_idx, starts) in zip((a, b), candidates)
        ]
        id_tuples = [
            binary_array(side.ids.view(np.uint8), 4 * side.offsets) for side in windows
        ]
        encoded = pc.dictionary_encode(
            pc.binary_join_element_wise(*id_tuples, _TUPLE_DELIMITER)
        )
        codes = encoded.indices.to_numpy()
        window_idx_by_code = np.empty(len(encoded.dictionary), np.int64)
        window_idx_by_code[codes] = np.arange(len(codes))
        text_offsets = np.searchsorted(windows[0].offsets, a.offsets)
        return cls(
            text_offsets, codes, *(side.take(window_idx_by_code) for side in windows)
        )

    @classmethod
    def unpack(
        cls, block: pa.Table, spellings: tuple[pa.Array, pa.Array]
    ) -> WindowedTexts:
        window_counts, codes, *sides = (
            unpack(block[name][0].as_py(), np.int32) for name in PACKED_COLUMNS
        )
        a, b = map(TokenSequences, sides[::2], map(offsets_of, sides[1::2]), spellings)
        return cls(offsets_of(window_counts), codes, a, b)

    def pack(self) -> dict[str, list[bytes]]:
        """Serialize to a single row with the columns in ``PACKED_COLUMNS``."""
        sides = [
            array
            for side in (self.a, self.b)
            for array in (side.ids, np.diff(side.offsets))
        ]
        arrays = [np.diff(self.offsets), self.codes, *sides]
        return {
            name: [pack(array.astype(np.int32))]
            for name, array in zip(PACKED_COLUMNS, arrays)
        }

    def totals(self, window_values: np.ndarray) -> np.ndarray:
        """Sum the per-window values for each text."""
        return segment_sums(window_values[self.codes], self.offsets)

    def expand(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand per-window item ``offsets`` into flat item indices and per-text offsets."""
        lengths = np.diff(offsets)[self.codes]
        return ranges(offsets[self.codes], lengths), offsets_of(lengths)[self.offsets]

    def shifts(self, side: TokenSequences) -> np.ndarray:
        """Return, per window occurrence, the shift from token indices to positions in its text."""
        token_offsets = offsets_of(np.diff(side.offsets)[self.codes])
        text_starts = np.repeat(token_offsets[self.offsets[:-1]], np.diff(self.offsets))
        return token_offsets[:-1] - text_starts - side.offsets[self.codes]

    def joined(self, window_values: pa.Array) -> pa.Array:
        """Concatenate the per-window bytes for each text."""
        data, starts = to_utf8_buffers(window_values.take(self.codes))
        return binary_array(data, starts[self.offsets])


class WindowLinks:
    """Token alignment between the windows in ``a`` and those in ``b``.

    A link starts at every offset where either side starts a token, and pairs ``token_a`` with
    ``token_b``. A group starts wherever both sides start a token. ``link_offsets`` and
    ``group_offsets`` hold the index of each window's first link and first group.
    """

    def __init__(self, a: TokenSequences, b: TokenSequences):
        self._a, self._b = a, b
        starts_a, starts_b = a.starts(), b.starts()
        start_flags = np.zeros(starts_a[-1] + 1, np.int8)
        start_flags[starts_a] = 1
        start_flags[starts_b] += 2
        start_flags = start_flags[np.flatnonzero(start_flags)]
        token_a = np.cumsum(start_flags & 1) - 1
        token_b = np.cumsum(start_flags >> 1) - 1
        shared_starts = np.flatnonzero(start_flags == 3)
        self.token_a = token_a[:-1]
        self.token_b = token_b[:-1]
        self._first_a = token_a[shared_starts]
        self._first_b = token_b[shared_starts]
        self.group_offsets = np.searchsorted(self._first_a, a.offsets)
        self.link_offsets = shared_starts[self.group_offsets]

    def pairs(self) -> np.ndarray:
        """Pack each link's two token ids into a long, with A's id in the upper 32 bits."""
        return (
            self._a.ids[self.token_a].astype(np.int64) << 32 | self._b.ids[self.token_b]
        )

    def notation(self) -> pa.Array:
        """Serialize each window's groups as ``;a1,a2|b1;a3|b2,b3``."""
        a = self._a
        b = self._b
        first_a = self._first_a
        first_b = self._first_b
        starts_a = first_a[:-1] + first_b[:-1]
        starts_b = first_a[1:] + first_b[:-1]
        entries = np.empty(len(a.ids) + len(b.ids), np.int32)
        entries[ranges(starts_a, np.diff(first_a))] = len(_SEPARATORS) * a.ids
        entries[ranges(starts_b, np.diff(first_b))] = len(_SEPARATORS) * b.ids
        entries[starts_a] += _SEPARATORS.index(";")
        entries[starts_b] += _SEPARATORS.index("|")

        ids, separators = np.divmod(
            np.arange(entries.max(initial=0) + 1), len(_SEPARATORS)
        )
        separators = pa.array(_SEPARATORS).take(separators)
        ids = pc.cast(ids, pa.string())
        data, starts = to_utf8_buffers(
            pc.binary_join_element_wise(separators, ids, "").take(entries)
        )
        return binary_array(data, starts[a.offsets + b.offsets])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(offsets_of(values)[offsets])


def _find_space_prefixed_tokens(side: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and byte offsets of space-prefixed tokens, plus an end sentinel."""
    has_space_prefix = pc.starts_with(side.spellings, " ").to_numpy(
        zero_copy_only=False
    )
    token_idx = np.append(np.flatnonzero(has_space_prefix[side.ids]), len(side.ids))
    return token_idx, side.starts()[token_idx]
