"""Test apportionment against sequential seat allocation, and source mixing against its targets."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lonepine.llm import apportionment
from lonepine.llm.apportionment import apportion, allocate_capped_shares, sainte_lague
from lonepine.llm.mixing import SourceMix, materialize_mix
from lonepine.llm.text import word_count
from lonepine.session import ROWS_PER_TASK
from tests.llm.corpora import documents, sorted_rows, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, to_sorted_pandas

MIX = SourceMix((5, 2, 1), budget=1.5, block_words=8, documents_per_shard=20)


def reference_targets(sizes, weights):
    """Allocate the budget by weight in exact fractions, capping each source at twice its size."""
    targets = {}
    remaining_budget = Fraction(3 * sum(sizes), 2)
    for n in sorted(range(len(sizes)), key=lambda n: Fraction(sizes[n], weights[n])):
        remaining_weight = sum(
            weight for i, weight in enumerate(weights) if i not in targets
        )
        targets[n] = min(2 * sizes[n], remaining_budget * weights[n] / remaining_weight)
        remaining_budget -= targets[n]
    return [float(targets[n]) for n in range(len(sizes))]


@pytest.fixture(scope="module")
def sized(spark):
    rows = [
        (n, generate_text(n, 20 + n % 50), ["a", "a", "a", "B", "b", "é", None][n % 7])
        for n in range(210)
    ]
    return documents(spark, rows + make_edge_case_rows()).withColumn(
        "size", word_count("text")
    )


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=7),
    st.integers(0, 80),
)
def test_allocates_seats_by_highest_quotient(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            n for n, (votes, cap) in enumerate(parties) if votes and expected[n] < cap
        ]:
            expected[
                max(
                    eligible, key=lambda n: Fraction(parties[n][0], 2 * expected[n] + 1)
                )
            ] += 1
    votes, caps = np.array(parties, int).reshape(-1, 2).T
    assert list(sainte_lague(votes, seats, caps)) == expected


def test_breaks_ties_by_input_order_with_many_parties():
    allocation = sainte_lague(np.ones(300_000), 750_000, np.full(300_000, 9))
    assert list(allocation) == [3] * 150_000 + [2] * 150_000


def test_redistributes_excess_until_no_cap_is_exceeded():
    shares = allocate_capped_shares(
        150, np.array([5.0, 2, 1, 0]), np.array([20, 70, 500, 9])
    )
    assert list(shares) == [20, 70, 60, 0]
    assert list(allocate_capped_shares(150, np.array([1.0, 1]), np.array([20, 0]))) == [
        20,
        0,
    ]


def test_each_source_meets_target_within_one_block_per_shard(sized):
    plan_pdf = to_sorted_pandas(MIX.plan(sized)).fillna({"source": "\U0010ffff"})
    sources = plan_pdf.groupby("source").agg(
        words=("size", "sum"),
        taken=("taken", "sum"),
        target=("target", "max"),
        rows=("size", "size"),
    )
    sizes = sources.words.to_numpy()
    np.testing.assert_allclose(
        sources.target, reference_targets(sizes.tolist(), [5, 2, 1, 5, 2])
    )
    assert (
        (sources.taken - sources.target).abs() <= 8 * np.ceil(sources.rows / 20)
    ).all()
    assert (sources.taken[sources.target < 2 * sizes] % 8 == 0).all()
    assert plan_pdf.taken.between(0, 2 * plan_pdf["size"]).all()
    assert list(plan_pdf.source_size) == list(plan_pdf.source.map(sources.words))
    assert len(plan_pdf) == sized.count() and set(plan_pdf.shard) == {"kept"}


def test_samples_source_smaller_than_one_block(spark):
    df = spark.createDataFrame(
        [(1, "large", 10**6), (2, None, 3)], ["doc_id", "source", "size"]
    )
    plan_df = SourceMix((5, 2, 1), budget=1.5).plan(df)
    assert plan_df.where("source is null").select("target", "taken").collect() == [
        (6, 6)
    ]


def test_sampling_depends_on_seed_not_partitioning(sized):
    plans = [
        MIX.plan(sized),
        MIX.plan(sized.repartition(5)),
        replace(MIX, seed=1).plan(sized),
    ]
    baseline, repartitioned, reseeded = (
        sorted_rows(plan_df.select("doc_id", "taken").collect()) for plan_df in plans
    )
    assert baseline == repartitioned != reseeded


def test_materialized_word_counts_match_plan(sized):
    plan_df = replace(MIX, weights={"a": 3, None: 1}, budget=0.7).plan(sized)
    word_counts = Counter()
    originals = {row.doc_id: row.text for row in sized.collect()}
    for row in materialize_mix(plan_df).collect():
        word_counts[row.doc_id] += len(row.text.encode().split())
        assert row.source in ("a", None)
        assert (
            row.doc_id in (None, -5)
            or len(row.spans) == 2
            or row.text in originals[row.doc_id]
        )
    assert word_counts == Counter(
        dict(plan_df.groupBy("doc_id").sum("taken").collect())
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", None)]], ids=["no rows", "no words"]
)
def test_handles_corpus_without_words(spark, rows):
    plan_df = MIX.plan(documents(spark, rows).withColumn("size", word_count("text")))
    assert [(row.target, row.taken) for row in plan_df.collect()] == [(0, 0)] * len(
        rows
    )
    assert materialize_mix(plan_df).count() == 0


def test_distributed_apportionment_matches_in_memory(spark, monkeypatch):
    monkeypatch.setattr(apportionment, "SEATS_PER_RUN", 4)
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for group in range(40):
        votes, caps = rng.integers(0, [[6], [20]], (2, 1 + group % 9))
        seats = int(rng.integers(0, caps.sum() + 3))
        expected += sainte_lague(votes, seats, caps).tolist()
        parties = enumerate(zip(votes.tolist(), caps.tolist()))
        rows += [
            (group, party, *fields, seats, 0.0, np.inf) for party, fields in parties
        ]
    columns = ["election", "party", "votes", "cap", "seats", "low", "high"]
    allocation_df = apportion(spark.createDataFrame(rows, columns), "election", "party")
    assert list(to_sorted_pandas(allocation_df, "election", "party").won) == expected


@pytest.mark.parametrize(
    ("weights", "budget"),
    [((5, 2, 1), 1.5), ({"hot": 3, "7": 0.5, None: 1}, 0.4)],
    ids=["repeating", "named"],
)
def test_plan_unchanged_when_sources_and_shards_exceed_task_size(
    spark, configure, weights, budget
):
    source_expr = "if(id % 3 = 0, 'hot', string(nullif(id % 91, 5))) as source"
    df = spark.range(900).selectExpr(
        "id as doc_id", source_expr, "id * id % 53 as size"
    )
    mix = SourceMix(weights, budget, documents_per_shard=4)
    expected = mix.plan(df).drop("spans").toArrow()
    configure({ROWS_PER_TASK: "40"})
    assert_same_rows(mix.plan(df).drop("spans"), expected)


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="finite weights"):
        SourceMix(weights)
