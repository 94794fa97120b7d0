"""An exact candidate filter for groups of texts that share a template but are not near-duplicates.

Such texts collide in many MinHash bands, and their pairs are too close to the threshold to prune.
However, two sets reach Jaccard similarity t only if their overlap is at least 2t / (1 + t) of the
smaller set. A text is *distinctive* if less than that fraction of its shingles are common in the
group. Two distinctive texts can match only through rare shingles, which have short posting lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lonepine.llm.minhash import ShingleMatcher
from lonepine.llm.rows import store
from lonepine.llm.text import make_text_udf

# Relative tolerance on the required overlap, so rounding cannot drop a pair at the threshold.
BOUND_TOLERANCE = 1e-9


def split_by_rare_shingles(
    nodes: DataFrame, matcher: ShingleMatcher
) -> tuple[DataFrame, DataFrame]:
    """Return the distinctive nodes and their candidate pairs, given (node, size, text) rows.

    Each candidate pair appears once, as ``low`` and ``high``.
    """
    min_overlap_ratio = (
        (1 - BOUND_TOLERANCE) * matcher.threshold / (1 + matcher.threshold)
    )
    posting_lists = _build_posting_lists(nodes, matcher)
    postings = posting_lists.select("*", F.explode("holders").alias("node"))
    distinctive = store(
        postings.groupBy("node")
        .agg(F.sum("shingles").alias("rare"))
        .join(nodes.select("node", "size"), "node")
        .selectExpr("node", "size", "size - rare as common")
        .filter(F.col("common") < 2 * min_overlap_ratio * F.col("size"))
    )
    low_nodes, high_nodes = (
        distinctive.select(
            F.col("node").alias(side), F.struct("size", "common").alias(f"of_{side}")
        )
        for side in ("low", "high")
    )
    max_overlap = F.col("shared") + F.least("of_low.common", "of_high.common")
    candidate_pairs = (
        postings.filter(F.size("holders") > 1)
        .join(low_nodes, F.col("node") == F.col("low"))
        .select("low", "of_low", "shingles", F.explode("holders").alias("high"))
        .filter("low < high")
        .groupBy("low", "of_low", "high")
        .agg(F.sum("shingles").alias("shared"))
        .join(high_nodes, "high")
        .filter(
            max_overlap
            >= min_overlap_ratio * (F.col("of_low.size") + F.col("of_high.size"))
        )
    )
    return distinctive.select("node"), candidate_pairs.select("low", "high")


def _build_posting_lists(nodes: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    """Return each distinct posting list (``holders``) and the number of rare ``shingles`` with it.

    ``rare_holders + 1`` rows prove a shingle is common, so no task shuffles more per shingle.
    """
    shingles_udf = make_text_udf(matcher.shingle_lists, "array<long>")
    row_number = F.row_number().over(Window.partitionBy("shingle").orderBy("node"))
    return store(
        nodes.select("node", F.explode(shingles_udf("text")).alias("shingle"))
        .withColumn("nth", row_number)
        .filter(F.col("nth") <= matcher.rare_holders + 1)
        .groupBy("shingle")
        .agg(F.sort_array(F.collect_list("node")).alias("holders"))
        .filter(F.size("holders") <= matcher.rare_holders)
        .groupBy("holders")
        .agg(F.count("*").alias("shingles"))
    )
