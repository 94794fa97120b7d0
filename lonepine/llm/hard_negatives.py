"""Mine hard negatives: rows with another label that score almost as high as an anchor's positives.

The highest-scoring rows with other labels are often mislabelled positives, and low-scoring ones
give no training signal. Each positive therefore defines a window below its own score, and the
top-scoring rows within that window are selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.llm.multi_index import IndexLayout, MultiIndex
from lonepine.llm.rows import store
from lonepine.llm.vectors import TOO_HIGH, TOO_LOW, materialize_valid_vectors
from lonepine.sources.scratch import materialize_in_parent_scope, scratch_scope


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_window: tuple[int, int] = (50, 95),
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return triplets for each anchor's top ``num_positives`` and their top ``num_negatives``.

    Both inputs have vec_id, label and an integer array ``vector``. Scores are exact inner products,
    with ties broken by the smaller id. ``percent_window`` gives inclusive bounds on a negative's
    score as a percentage of its positive's, so a positive scoring below zero has no negatives. The
    result has anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows with a null id, label, vector or vector element are ignored, and shorter vectors are
    zero-padded. An anchor never matches its own id, and duplicate rows are queried and matched
    independently. If fewer rows qualify than requested, all of them are returned. Raises an error
    if a positive's score overflows a long.
    """
    lower, upper = percent_window
    if num_positives < 1 or num_negatives < 1 or not 0 <= lower < upper <= 100:
        raise ValueError(
            "Ask for a positive, a negative, and two rising percentages from 0 to 100"
        )
    with scratch_scope():
        index = MultiIndex.build(candidates, layout)
        queries = materialize_valid_vectors(anchors, F.col("label").cast("string"))
        unbounded_window = {
            "floors": F.array(F.lit(TOO_LOW)),
            "ceilings": F.array(F.lit(TOO_HIGH)),
        }
        positives = index.search(
            queries.withColumns(unbounded_window), num_positives, same_label=True
        )
        positive_list = F.collect_list(F.struct("vec_id", "score")).alias("positives")
        queries = store(
            queries.join(
                positives.filter("score >= 0").groupBy("row").agg(positive_list), "row"
            )
        )

        windows = {
            "floors": F.transform(
                "positives", lambda p: F.ceil(_percent_of(p.score, lower))
            ),
            "ceilings": F.transform(
                "positives", lambda p: F.floor(_percent_of(p.score, upper))
            ),
        }
        windows = {name: bounds.cast("array<long>") for name, bounds in windows.items()}
        negatives = index.search(
            queries.withColumns(windows), num_negatives, same_label=False
        )
        anchor_positives = queries.select(
            "row", F.col("vec_id").alias("anchor_id"), "positives"
        )
        positive = F.col("positives")[F.col("window")]
        triplets = negatives.join(anchor_positives, "row").select(
            "anchor_id",
            positive["vec_id"].alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
        return materialize_in_parent_scope(store(triplets))


def _percent_of(score: Column, percent: int) -> Column:
    """Compute a percentage of ``score`` using decimals to avoid rounding and overflow."""
    return score.cast("decimal(19)") * percent / 100
