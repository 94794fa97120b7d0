"""Capped proportional allocation and Sainte-Lague apportionment for arrays and DataFrames.

At a *level* of x seats per vote, a party's share is ``min(x * votes, cap)`` and its seat count is
that share rounded. Rounding changes the total by at most half a seat per party, so a lower and an
upper level determine all but a few seats per party. Only those need to be ranked in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.llm.arrays import segment_ids_from_lengths, ranges
from lonepine.llm.rows import store
from lonepine.operators.ordering import add_row_numbers
from lonepine.operators.skew import skew_aware_join

# One party may compete for nearly all remaining seats, so explode them in chunks of this size.
SEATS_PER_RUN = 4096


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (shares > caps)
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient, votes / (2 * seats won + 1).

    Ties go to the first party, and no party exceeds its cap. The cutoff quotient is found by
    bisection and only the seats near it are sorted, so runtime is independent of the seat count.
    """
    caps = np.where(votes > 0, caps, 0).astype(np.int64)
    if seats >= caps.sum():
        return caps

    def count_seats(quotient: float) -> np.ndarray:
        return np.minimum((votes / quotient + 1) // 2, caps).astype(np.int64)

    low, high = 0.0, 2.0 * votes.max()
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if count_seats(mid).sum() > seats else (low, mid)
    allocated = count_seats(high * (1 + 1e-12))
    candidate_counts = count_seats(low * (1 - 1e-12)) - allocated
    party_ids = segment_ids_from_lengths(candidate_counts)
    order = np.argsort(
        -(votes[party_ids] / (2 * ranges(allocated, candidate_counts) + 1)),
        kind="stable",
    )
    return allocated + np.bincount(
        party_ids[order[: seats - allocated.sum()]], minlength=len(allocated)
    )


def solve_fill_levels(parties_df: DataFrame, totals: Sequence[float]) -> list[float]:
    """Find the level at which the capped shares sum to each total, given ``votes`` and ``cap``.

    The level is infinite if the total exceeds the sum of caps. Each iteration runs one aggregation.
    """
    parties_df, levels = parties_df.filter("votes > 0"), [0.0] * len(totals)

    def compute_next_level(level: float, total: float) -> Column:
        is_capped = F.col("votes") * level >= F.col("cap")
        remaining = total - F.sum(F.when(is_capped, F.col("cap")).otherwise(0))
        return F.coalesce(
            remaining / F.sum(F.when(~is_capped, F.col("votes"))), F.lit(math.inf)
        )

    while True:
        estimates = parties_df.agg(*map(compute_next_level, levels, totals)).first()
        new_levels = [max(pair) for pair in zip(levels, estimates)]
        if all(
            math.isclose(old, new, rel_tol=1e-15)
            for old, new in zip(levels, new_levels)
        ):
            return new_levels
        levels = new_levels


def capped_share_at_level(level: Column | float) -> Column:
    """Compute a party's capped share from its ``votes`` and ``cap`` columns."""
    return F.when(F.col("votes") > 0, F.least("cap", F.col("votes") * level)).otherwise(
        0.0
    )


def apportion(parties_df: DataFrame, group: str, party: str) -> DataFrame:
    """Add a ``won`` column of :func:`sainte_lague` seats per group, without collecting any group.

    Each row needs ``votes`` and ``cap``, plus its group's ``seats`` and two levels: ``low``, at
    which the rounded shares sum to at most ``seats``, and ``high``, at which they reach ``seats``
    or every party is capped. Ties go to the lowest ``party``.
    """
    min_seats, max_seats = (
        F.floor(F.greatest(capped_share_at_level(F.col(level)), F.lit(0)) + 0.5)
        for level in ("low", "high")
    )
    parties_df = store(parties_df.withColumns({"won": min_seats, "most": max_seats}))
    remaining_df = parties_df.groupBy(group).agg(
        (F.max("seats") - F.sum("won")).alias("vacant")
    )

    chunk_end = F.least(F.col("run") + SEATS_PER_RUN, "most") - 1
    candidates_df = (
        parties_df.filter("won < most")
        .withColumn(
            "run", F.explode(F.sequence("won", F.col("most") - 1, F.lit(SEATS_PER_RUN)))
        )
        .withColumn("held", F.explode(F.sequence("run", chunk_end)))
        .select(
            group,
            party,
            "held",
            (-F.col("votes") / (2 * F.col("held") + 1)).alias("weakness"),
        )
    )
    ranked_df = add_row_numbers(
        candidates_df, [group], ["weakness", party, "held"], "rank"
    )
    extra_seats_df = (
        skew_aware_join(ranked_df, remaining_df, [group])
        .filter("rank <= vacant")
        .groupBy(group, party)
        .count()
    )
    final_seats = F.col("won") + F.coalesce("count", F.lit(0))
    joined_df = parties_df.join(extra_seats_df.hint("merge"), [group, party], "left")
    return joined_df.withColumn("won", final_seats).drop("most", "count")
