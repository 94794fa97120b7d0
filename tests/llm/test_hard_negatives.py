"""Test multi-index hard negative mining against a brute-force sort of all scores."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lonepine.llm.hard_negatives import mine_hard_negatives
from lonepine.llm.multi_index import IndexLayout, MultiIndex
from lonepine.llm.multi_index_cells import iter_sums_descending
from lonepine.llm.vectors import TOO_HIGH, TOO_LOW

VECTOR_SCHEMA = "vec_id long, label int, vector array<long>"
FINE_GRAINED_LAYOUT = IndexLayout(
    rows_per_cell=4, rows_per_block=60, anchors_per_tile=8
)


def brute_force_triplets(
    anchors, rows, num_positives=5, num_negatives=3, window=(50, 95)
):
    triplets = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for pos_score, positive_id, _ in [row for row in ranked if row[2]][
            :num_positives
        ]:
            candidates = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label
                and -window[0] * pos_score <= -100 * score <= -window[1] * pos_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, -pos_score, score)
                for rank, (vec_id, score) in enumerate(candidates[:num_negatives], 1)
            ]
    return sorted(triplets)


def make_clustered_vectors(count, spread, width=6, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-100, 100, (12, width))
    vectors = centroids[np.arange(count) % 12] + rng.integers(
        -spread, spread + 1, (count, width)
    )
    return list(
        zip(range(-7, count), rng.integers(0, 4, count).tolist(), vectors.tolist())
    )


@given(*[st.lists(st.integers(-9, 9), min_size=1, max_size=6)] * 2)
def test_heap_yields_each_cell_once_by_descending_sum(first, second):
    cells = list(iter_sums_descending(np.array(first), np.array(second)))
    assert [total for total, _, _ in cells] == sorted(map(sum, product(first, second)))[
        ::-1
    ]
    assert len({(i, j) for _, i, j in cells}) == len(cells)
    assert all(total == first[i] + second[j] for total, i, j in cells)


@pytest.mark.parametrize(
    "spread", [1, 200], ids=["tight clusters and ties", "no structure"]
)
def test_triplets_match_brute_force(spark, spread):
    rows = make_clustered_vectors(600, spread)
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    df = df.selectExpr("*", "1 as row", "2 as block", "3 as floors", "4 as score")
    triplets_df = mine_hard_negatives(
        df.filter("vec_id % 20 = 0"), df, layout=FINE_GRAINED_LAYOUT
    )
    expected = brute_force_triplets([row for row in rows if row[0] % 20 == 0], rows)
    assert sorted(triplets_df.collect()) == expected and len(expected) > 200


def test_bounds_prune_most_rows_and_skewed_cell_spans_multiple_blocks(spark):
    rows = make_clustered_vectors(1600, 2) + [
        (10_000 + n, n % 4, [3] * 6) for n in range(800)
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    index = MultiIndex.build(df, FINE_GRAINED_LAYOUT)
    block_sizes = [
        row["count"] for row in index.rows.groupBy("block").count().collect()
    ]
    assert (
        sum(block_sizes) == len(rows)
        and max(block_sizes) < 2 * FINE_GRAINED_LAYOUT.rows_per_block
    )

    anchors_df = df.filter("vec_id between 0 and 23").withColumns(
        {
            "row": F.col("vec_id"),
            "label": F.col("label").cast("string"),
            "floors": F.array(F.lit(TOO_LOW)),
            "ceilings": F.array(F.lit(TOO_HIGH)),
        }
    )
    visits, scored = (
        index.visit(anchors_df, 5, True).agg(F.count("*"), F.sum("scored")).first()
    )
    assert visits < 24 * len(block_sizes) / 4 and scored < 24 * len(rows) / 8


def test_handles_edge_case_rows_window_bounds_and_large_values(spark):
    valid_rows = [
        (1, 0, [1, 0]),
        (2, 0, [100]),
        (2, 0, [100]),
        (3, 0, []),
        (4, 0, [-8, 1, 1]),
    ]
    valid_rows += [(n, 1, [n, 5]) for n in (-6, 0, 49, 50, 95, 96)]
    valid_rows += [
        (200, 2, [2**31, 7]),
        (201, 2, [2**31 - 1, 1]),
        (202, 3, [2**30 + 1, -3]),
    ]
    invalid_rows = [(None, 0, [9]), (7, None, [90]), (8, 1, None), (9, 1, [90, None])]
    df = spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA)
    actual = sorted(mine_hard_negatives(df, df).collect())
    assert actual == brute_force_triplets(valid_rows, valid_rows)
    assert {row.negative_id for row in actual if row[:2] == (1, 2)} == {50, 95}
    assert any(row.positive_score > 2**61 for row in actual)


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, [3]), (2, 0, [3])]], ids=["no rows", "one label"]
)
def test_handles_no_triplets_and_rejects_reversed_window(spark, rows):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    anchors_df = spark.createDataFrame([(5, 0, [1])], VECTOR_SCHEMA)
    assert mine_hard_negatives(anchors_df, df).count() == 0
    with pytest.raises(ValueError, match="rising percentages"):
        mine_hard_negatives(df, df, percent_window=(95, 50))
