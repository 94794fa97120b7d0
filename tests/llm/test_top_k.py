"""Tests for histogram-based top-k selection against a full sort of all scores."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lonepine.llm import top_k as search
from lonepine.llm.top_k import top_k
from lonepine.llm.vectors import quantize, visit_blocks

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_scores = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("largest", "bin_bits"), [(2, 2), (5 * 10**8, 16)], ids=["ties", "beyond doubles"]
)
def test_tiled_multi_pass_ranking_matches_brute_force(spark, largest, bin_bits):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (150, 4))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -20))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 as row", "2 as low", "3 as block"
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 4 = 0"),
        vectors_df,
        5,
        vectors_per_block=30,
        bin_bits=bin_bits,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::4], rows, 5)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [2, 2, 9]),
        (4, [2, 2, 9]),
        (7, [2**40, 0]),
    ]
    invalid_rows = [(None, [1, 1]), (5, None), (6, [1, None])]
    vectors_df = spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA)
    assert sorted(top_k(vectors_df, vectors_df, 9).collect()) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )


def test_outlier_vector_works_as_query_and_candidate_without_extra_full_pass(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).integers(-90, 90, (1200, 8))
    vectors[50, 3] = 6_000_000 * 256
    rows = list(enumerate(vectors.tolist()))
    visit_counts = []

    def visit_blocks_spy(queries_df, *args):
        visit_counts.append(queries_df.agg(F.sum(F.size("blocks"))).first()[0])
        return visit_blocks(queries_df, *args)

    monkeypatch.setattr(search, "visit_blocks", visit_blocks_spy)
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 3, vectors_per_block=40
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::50], rows, 3)
    assert visit_counts[0] == 24 * 30 and sum(visit_counts[1:]) < visit_counts[0] / 3


def test_long_overflow_raises_only_for_returned_scores(spark):
    rows = [(1, [2**62, 2**62]), (2, [2**62, 1 - 2**62]), (3, [-4, 0]), (4, [4, 0])]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id = 1")
    assert top_k(queries_df, vectors_df.filter("vec_id < 4"), 1).collect() == [
        (1, 1, 2, 2**62)
    ]
    with pytest.raises(SparkRuntimeException, match="does not fit a long"):
        top_k(queries_df, vectors_df, 1)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [3])], [(1, [0]), (2, [0]), (3, [0])]],
    ids=["none", "one", "zeros"],
)
def test_handles_degenerate_inputs(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert sorted(top_k(vectors_df, vectors_df, 1).collect()) == brute_force_top_k(
        rows, rows, 1
    )


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    vectors_df = spark.createDataFrame(
        [([0.5, -0.001, nan, -inf, None, 1e30],)], "x array<float>"
    )
    assert vectors_df.select(quantize(F.col("x"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="does not fit a long"):
        vectors_df.select(quantize(F.slice("x", 6, 1), 256)).first()
