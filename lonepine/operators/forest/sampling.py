"""NumPy kernel that samples the rows for each tree, using one algorithm for all group sizes.

A group's rows are ordered in a random queue: each copy of a row gets an exponential arrival time
that depends only on the seed and the row. Whenever a tree samples a row that no earlier tree has
used, it takes the next one from the queue. A forest therefore needs only a prefix of the queue,
which a row-level filter can select before any shuffle. Adding trees only extends that prefix.
"""

from __future__ import annotations

import math

import numpy as np

from lonepine.operators.forest.growth import random_bits, uniform

# Arrival times are integer multiples of this, so their sums are exact however rows are batched.
TIME_RESOLUTION = 2.0**-56


def row_seeds(seed: int, row_keys: np.ndarray) -> np.ndarray:
    """Derive one seed per row of ``row_keys``, a matrix of 64-bit values."""
    seeds = np.full(len(row_keys), seed, np.uint64)
    for column in row_keys.T:
        seeds = random_bits(seeds, column.view(np.uint64))
    return seeds


def queue_prefix_fraction(num_draws: int, population: int) -> float:
    """Return the queue fraction covering ``num_draws`` rows, plus ten standard deviations."""
    return min(1.0, (num_draws + 10 * math.isqrt(num_draws) + 100) / population)


def is_in_queue_prefix(
    seeds: np.ndarray, copies: np.ndarray, fraction: float
) -> np.ndarray:
    """Return a mask of the rows whose first copy falls in the first ``fraction`` of the queue."""
    return (
        -np.expm1(
            -_interarrival_times(seeds, copies, np.zeros_like(copies)) * TIME_RESOLUTION
        )
        <= fraction
    )


def build_queue_prefix(
    seeds: np.ndarray, copies: np.ndarray, fraction: float
) -> np.ndarray:
    """Return row indices in arrival order, one per copy, for at least ``fraction`` of the queue."""
    indices = np.flatnonzero(is_in_queue_prefix(seeds, copies, fraction))
    expected = copies[indices] * fraction
    counts = np.minimum(
        copies[indices], (expected + 10 * np.sqrt(expected) + 20).astype(np.int64)
    )
    offsets = np.cumsum(counts) - counts
    indices = np.repeat(indices, counts)
    gaps = _interarrival_times(
        seeds[indices],
        copies[indices],
        np.arange(len(indices)) - np.repeat(offsets, counts),
    )
    elapsed = np.cumsum(gaps)
    return indices[
        np.argsort(
            elapsed - np.repeat((elapsed - gaps)[offsets], counts), kind="stable"
        )
    ]


def sample_queue_positions(
    rng: np.random.Generator, population: int, num_trees: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``sample_size`` distinct queue positions and a split seed for each tree."""
    positions = np.empty((num_trees, sample_size), np.int64)
    seeds = np.empty(num_trees, np.uint64)
    num_used = 0
    for tree in range(num_trees):
        positions[tree] = rng.choice(
            population, sample_size, replace=False, shuffle=False
        )
        seeds[tree] = rng.bit_generator.random_raw()
        if num_used < population:
            # Rows that no tree has sampled are interchangeable, so take the next ones in the queue.
            unseen = np.flatnonzero(positions[tree] >= num_used)
            positions[tree, unseen] = np.arange(num_used, num_used + len(unseen))
            num_used += len(unseen)
    return positions, seeds


def _interarrival_times(
    seeds: np.ndarray, copies: np.ndarray, num_arrived: np.ndarray
) -> np.ndarray:
    """Return the time until each row's next copy arrives, in units of ``TIME_RESOLUTION``."""
    return (
        -np.log1p(-uniform(seeds, num_arrived))
        / (copies - num_arrived)
        / TIME_RESOLUTION
    ).astype(np.int64)
