"""Task-local kernels for duplicate substring detection: suffix selection and bucket sorting.

A *window* is a substring of the target length. Its *anchor* is its minimizer: the position with the
smallest hash among those followed by at least ``lead`` bytes of the window. Equal windows have
their anchors at the same offset, so sorting only the suffixes that start at anchors misses no
matches. Consecutive windows that share an anchor form a *piece*, which is shuffled with the suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lonepine.llm.arrays import (
    MIX64_MULTIPLIERS,
    sliding_uint64,
    segment_ids_from_lengths,
    ranges,
)

# A hash and a position within a step are packed into 32 bits, which also limits the window length.
WINDOWS_PER_STEP = 1 << 15

BYTES_PER_LOT = 1 << 19
PIECES_PER_LOT = 1 << 17


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme for ``length``-byte windows with at least ``lead`` bytes from the anchor."""

    length: int
    lead: int

    @property
    def reach(self) -> int:
        """The maximum byte offset of an anchor within its window."""
        return self.length - self.lead

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each piece's text index, anchor in ``data``, and byte counts before and from it."""
        if len(data) < self.length:
            return (np.empty(0, np.int64),) * 4
        changes, anchors = self._anchor_changes(data)
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([changes, offsets, window_ends]))
        start = bounds[:-1][np.diff(bounds) > 0]
        stop = bounds[1:][np.diff(bounds) > 0]
        text_idx = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start < window_ends[text_idx]
        text_idx = text_idx[in_bounds]
        start = start[in_bounds]
        stop = stop[in_bounds]
        anchor = anchors[np.searchsorted(changes, start, "right") - 1]
        return text_idx, anchor, anchor - start, stop - 1 + self.length - anchor

    def lots_of_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield :meth:`pieces` in bounded batches, since periodic text has one piece per period."""
        pending = np.empty((4, 0), np.int64)
        for start in range(0, len(data), BYTES_PER_LOT):
            chunk = data[start : start + BYTES_PER_LOT + self.length - 1]
            text_idx, anchor, before, after = self.pieces(
                chunk, np.clip(offsets - start, 0, len(chunk))
            )
            pending = np.hstack([pending, [text_idx, anchor + start, before, after]])
            while pending.shape[1] > PIECES_PER_LOT:
                yield pending[:, :PIECES_PER_LOT]
                pending = pending[:, PIECES_PER_LOT:]
        if pending.size:
            yield pending

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor changes, and the new anchors."""
        limbs = sliding_uint64(data)
        num_windows = len(data) - self.length + 1
        changes, anchors, prev_anchor = [], [], -1
        for start in range(0, num_windows, WINDOWS_PER_STEP):
            stop = min(start + WINDOWS_PER_STEP, num_windows) + self.reach
            hashes = limbs[start:stop] * MIX64_MULTIPLIERS[0]
            hashes += (
                limbs[start + self.lead - 8 : stop + self.lead - 8]
                * MIX64_MULTIPLIERS[1]
            )
            positions = np.arange(stop - start, dtype=np.uint32)
            minimizers = (hashes >> 48).astype(np.uint32) << 16 | positions
            covered = 1
            while covered <= self.reach:
                step = min(covered, self.reach + 1 - covered)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered += step
            minimizers &= 0xFFFF
            first_changed = int(minimizers[0]) + start != prev_anchor
            change_idx = np.flatnonzero(
                np.r_[first_changed, minimizers[1:] != minimizers[:-1]]
            )
            changes.append(change_idx + start)
            anchors.append(minimizers[change_idx].astype(np.int64) + start)
            prev_anchor = int(minimizers[-1]) + start
        return np.concatenate(changes), np.concatenate(anchors)

    def surroundings(self, data: np.ndarray) -> np.ndarray:
        """Return a view whose row i is the context around byte i, with that byte at ``reach``."""
        return sliding_window_view(
            np.pad(data, (self.reach, self.length)), self.reach + self.length
        )

    def extent(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that each piece covers in its anchor's context."""
        column = np.arange(-self.reach, self.length, dtype=np.int16)
        start, stop = (bound.astype(np.int16)[:, None] for bound in (-before, after))
        return (column >= start) & (column < stop)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort the rows of ``keys`` using three-way radix quicksort (Bentley and Sedgewick).

    Each partition is split around a pivot on one column, and only rows equal to the pivot advance
    to the next column. All partitions at a recursion level are split in one vectorized pass.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(keys)])
    column = np.array([0])
    while (unsorted := (size > 1) & (column < keys.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        column = column[unsorted]
        partition = segment_ids_from_lengths(size)
        rows = order[ranges(start, size)]
        pivot = keys[order[start + rng.integers(size)], column][partition]
        value = keys[rows, column[partition]]
        side = (value >= pivot).view(np.int8) + (value > pivot).view(np.int8)
        sizes = np.bincount(3 * partition + side, minlength=3 * len(size)).reshape(
            -1, 3
        )
        starts = start[:, None] + sizes.cumsum(axis=1) - sizes
        for side_idx in range(3):
            order[ranges(starts[:, side_idx], sizes[:, side_idx])] = rows[
                side == side_idx
            ]
        start = starts.ravel()
        size = sizes.ravel()
        column = (column[:, None] + [0, 1, 0]).ravel()
    return order


def _sort_keys(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack zero-padded strings into uint64 columns; a length column disambiguates the padding."""
    padded = np.zeros((len(strings), 8 * (-(-strings.shape[1] // 8) + 1)), np.uint8)
    padded[:, : strings.shape[1]] = strings
    keys = padded.view(">u8").astype(np.uint64)
    keys[:, -1] = lengths
    return keys


def _lcp_array(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each string's longest common prefix length with its predecessor; -1 for the first."""
    differs = np.ones((len(strings) - 1, strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[:, :-1])
    return np.r_[
        -1, np.minimum(differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    ]


def find_repeated_extents(
    pieces: np.ndarray, before: np.ndarray, after: np.ndarray, anchoring: Anchoring
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort a bucket's suffixes and find the windows that occur more than once in it.

    ``pieces`` holds one zero-padded row of context bytes per anchor. Returns, per piece, how many
    bytes before and from its anchor are covered by repeated windows (both 0 if none), and whether
    it is the representative of its group of identical pieces.
    """
    forward = pieces[:, anchoring.reach :]
    backward = pieces[:, : anchoring.reach][:, ::-1]
    keys = np.hstack([_sort_keys(forward, after), _sort_keys(backward, before)])
    order = multikey_quicksort(keys)
    keys = keys[order]
    is_duplicate = np.r_[False, (keys[1:] == keys[:-1]).all(axis=1)]
    distinct = order[~is_duplicate]

    match_before = np.zeros_like(before)
    match_after = np.zeros_like(after)
    lcp = _lcp_array(forward[distinct], after[distinct])
    candidates = distinct[
        np.maximum(lcp, np.r_[lcp[1:], -1]) + before[distinct] >= anchoring.length
    ]
    if len(candidates):
        match_before[candidates], match_after[candidates] = _find_partial_matches(
            forward[candidates],
            after[candidates],
            backward[candidates],
            before[candidates],
            anchoring,
        )
    full_matches = order[is_duplicate | np.r_[is_duplicate[1:], False]]
    match_before[full_matches], match_after[full_matches] = (
        before[full_matches],
        after[full_matches],
    )
    return match_before, match_after, np.isin(np.arange(len(pieces)), distinct)


def _find_partial_matches(
    forward: np.ndarray,
    after: np.ndarray,
    backward: np.ndarray,
    before: np.ndarray,
    anchoring: Anchoring,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the extents of repeated windows in distinct pieces, which must be in suffix order.

    The window that starts n bytes before an anchor repeats if another piece matches n bytes
    backward and the remaining bytes forward, i.e. if the two share a run in both sort orders.
    """
    backward_order = multikey_quicksort(_sort_keys(backward, before))
    backward_rank = np.argsort(backward_order)
    forward_lcp = _lcp_array(forward, after)
    backward_lcp = _lcp_array(backward[backward_order], before[backward_order])
    match_before = np.zeros_like(before)
    match_after = np.zeros_like(after)
    for n in range(anchoring.reach + 1):
        run_keys = np.cumsum(forward_lcp < anchoring.length - n) << 32
        run_keys |= np.cumsum(backward_lcp < n)[backward_rank]
        _, run_idx, run_sizes = np.unique(
            run_keys, return_inverse=True, return_counts=True
        )
        is_repeated = run_sizes[run_idx] > 1
        match_before[is_repeated] = n
        match_after[is_repeated & (match_after == 0)] = anchoring.length - n
    return match_before, match_after
