"""Tests for the Jaccard join and SimHash search against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lonepine.llm import jaccard
from lonepine.llm.arrays import list_array_to_matrix
from lonepine.llm.classes import connected_components
from lonepine.llm.jaccard import deduplicate, cluster_by_similarity
from lonepine.llm.minhash import ShingleMatcher
from lonepine.llm.simhash import HammingSearch, fingerprint, fingerprint_similarity
from lonepine.llm.text import Words
from lonepine.llm.tiles import TILE_KEY, assign_tiles, compute_bucket_sizes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def are_similar(one, other):
    return 5 * len(one & other) >= 4 * len(one | other)


def brute_force_classes(ids, items, are_linked):
    """Return (id, class id, link count) for each row, along with the number of classes."""
    link_counts = Counter()
    classes = [{n} for n in range(len(items))]
    for a, b in combinations(range(len(items)), 2):
        if are_linked(items[a], items[b]):
            link_counts.update((a, b))
            merged = classes[a] | classes[b]
            for member in merged:
                classes[member] = merged
    class_ids = [
        min((ids[m] for m in members if ids[m] is not None), default=None)
        for members in classes
    ]
    return list(
        zip(ids, class_ids, map(link_counts.__getitem__, range(len(ids))))
    ), len({min(c) for c in classes})


@pytest.fixture(scope="module")
def rows():
    """Return a near-threshold cluster, a chain, duplicates, and pairs at and just below 0.8."""
    texts = [apply_random_edits(generate_text(1, 200), n % 6, n) for n in range(60)]
    texts += [
        " ".join(generate_text(2, 400).split()[8 * n : 8 * n + 120]) for n in range(15)
    ]
    words = [f"w{n}" for n in range(104)]
    texts += [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    texts += [generate_text(n) + " " + generate_text(3, 100) for n in range(10, 30)]
    random.Random(0).shuffle(texts)
    return [(n, text, "a") for n, text in enumerate(texts)] + make_edge_case_rows()


@pytest.mark.parametrize("per_chunk", [1024, 7], ids=["whole buckets", "tiles"])
def test_classes_and_link_counts_match_brute_force(spark, rows, per_chunk):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    result_df = cluster_by_similarity(
        documents(spark, rows), ShingleMatcher(texts_per_chunk=per_chunk)
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        brute_force_classes(ids, shingle_sets, are_similar)[0]
    )


@pytest.mark.parametrize("per_chunk", [1024, 2], ids=["whole buckets", "tiles"])
def test_deduplicate_keeps_one_row_per_class(spark, rows, per_chunk, verified_pairs):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    members, num_classes = brute_force_classes(ids, shingle_sets, are_similar)
    docs_df = documents(spark, rows)
    deduped_rows = deduplicate(
        docs_df, ShingleMatcher(texts_per_chunk=per_chunk)
    ).collect()
    assert len(deduped_rows) == num_classes and {
        row.doc_id for row in deduped_rows
    } == {member[1] for member in members}
    assert set(deduped_rows) <= set(docs_df.collect())
    assert len(set(verified_pairs)) == len(verified_pairs)


def make_templated_texts(count):
    """Build texts with 170 shared and 30 varying words, plus a near-duplicate of every tenth."""
    texts = [
        f"{generate_text(0, 170)} {generate_text(n + 1, 30)}" for n in range(count)
    ]
    return texts + [f"{text} copied" for text in texts[::10]]


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record every candidate node pair that reaches exact verification."""
    pairs, original_verify = [], jaccard._verified

    def verify_spy(candidates_df, *args):
        candidate_pairs = candidates_df.select("node", F.explode("partners")).collect()
        pairs.extend(map(frozenset, candidate_pairs))
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    return pairs


def test_clustering_templated_texts_verifies_few_false_positives(spark, verified_pairs):
    texts = [*make_templated_texts(400), generate_text(0, 170)]
    docs_df = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    result_df = cluster_by_similarity(docs_df, ShingleMatcher(texts_per_crowd=16))
    expected, _ = brute_force_classes(
        range(len(texts)), [*map(shingles, texts)], are_similar
    )
    assert sorted(result_df.collect()) == expected and expected[-1][2] == 440
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * (440 + 40)


def test_templated_texts_are_deduplicated_with_few_pairs_verified_once(
    spark, verified_pairs
):
    docs_df = documents(
        spark, [(n, text, None) for n, text in enumerate(make_templated_texts(3000))]
    )
    assert sorted(row.doc_id for row in deduplicate(docs_df).collect()) == list(
        range(3000)
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 3000


def test_tiles_are_bounded_and_skip_pairs_of_settled_members(spark):
    members_df = spark.range(3000).selectExpr(
        "0 as table",
        "0L as key",
        "id as node",
        "1 / 128 as load",
        "id >= 50 as settled",
    )
    sizes = (
        assign_tiles(members_df, compute_bucket_sizes(members_df))
        .groupBy(*TILE_KEY)
        .count()
        .collect()
    )
    assert len(sizes) == 25 and max(size["count"] for size in sizes) < 256


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [
        " ".join(f"{n}w{i}" for i in range(length))
        for n in range(400)
        for length in (104, 84)
    ]
    signatures = list_array_to_matrix(
        ShingleMatcher().sketch(pa.array(texts)).field("bands")
    ).view(np.uint16)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.006)
    assert match_rates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.15
    )


@pytest.mark.parametrize("compared", [32, 128])
def test_pairs_are_pruned_when_posterior_is_below_tolerance(compared):
    matcher = ShingleMatcher()
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = matcher.fewest_matches(compared)
    assert posterior(min_matches - 1) < matcher.tolerance <= posterior(min_matches)


@pytest.mark.parametrize("edges_per_task", [1000, 10])
def test_long_chain_forms_one_connected_component(spark, configure, edges_per_task):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(0).sample(range(-50, 50), 60)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "a long, b long"
    )
    components = dict(connected_components(edges_df, edges_per_task).collect())
    assert components == dict.fromkeys(nodes, min(nodes)) | {70: 70, 71: 70}


def reference_simhash(text):
    bit_weights = np.zeros(64)
    for word, count in Counter((text or "").encode().lower().split()).items():
        word_hash = int(Words.of(pa.array([word])).hashes()[0])
        bit_weights += [
            (2 * (word_hash >> bit & 1) - 1) * count.bit_length() * min(len(word), 12)
            for bit in range(64)
        ]
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def test_fingerprints_match_reference_and_reflect_text_similarity(spark):
    texts = [
        generate_text(1, 500),
        apply_random_edits(generate_text(1, 500), 2, 0),
        generate_text(2, 500),
        *EDGE_CASE_TEXTS,
    ]
    fingerprints_df = documents(spark, [(0, text, None) for text in texts]).select(
        fingerprint("text").alias("own")
    )
    fingerprints = [row.own for row in fingerprints_df.collect()]
    assert [value % 2**64 for value in fingerprints] == [
        reference_simhash(text) for text in texts
    ]
    identical_score, edited_score, unrelated_score = (
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("own"), F.lit(fingerprints[0]))
        ).take(3)
    )
    assert identical_score == 1 and edited_score > 0.9 and unrelated_score < 0.75


@pytest.mark.parametrize(
    "search", [HammingSearch(), HammingSearch(5, 1, 6), HammingSearch(0, 1)], ids=str
)
def test_hamming_search_finds_all_fingerprints_within_radius(spark, search):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = [
        c ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for c in centres
        for n in range(25)
    ]
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    def hamming_distance(one, other):
        return ((one ^ other) % 2**64).bit_count()

    fingerprints_df = spark.createDataFrame(
        [*enumerate(fingerprints), (None, None)], "doc_id long, fingerprint long"
    )
    expected, _ = brute_force_classes(
        range(100), fingerprints, lambda a, b: hamming_distance(a, b) <= search.radius
    )
    result_df = search.classes(fingerprints_df.withColumn("node", F.lit("x"))).select(
        "doc_id", "class_id", "n_links"
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        [*expected, (None, None, None)]
    )
    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    assert sorted(search.pairs(fingerprints_df).collect()) == [
        pair for pair in pairs if pair[2] <= search.radius
    ]


def test_empty_input_returns_no_classes(spark):
    assert cluster_by_similarity(documents(spark, [])).count() == 0
    fingerprints_df = documents(spark, []).withColumn(
        "fingerprint", fingerprint("text")
    )
    assert HammingSearch().classes(fingerprints_df).count() == 0
