"""Test deleted interpolation against a Counter-based reference model."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lonepine.llm import language_model, ngram_counts
from lonepine.llm.language_model import (
    FREQUENCY_CLASSES,
    learn_weights,
    score_documents,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def trigrams(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_scores(text, train_texts, weights):
    ngrams = [
        gram[start:]
        for doc in train_texts
        for gram in trigrams(doc)
        for start in range(3)
    ]
    counts = Counter(ngrams)
    contexts = Counter(ngram[:-1] for ngram in ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    num_known = 0
    base_score = 0
    score = 0
    for gram in trigrams(text):
        seen = [gram[start:] for start in (2, 1, 0) if contexts[gram[start:-1]]]
        bucket = (
            len(seen) * FREQUENCY_CLASSES + contexts[seen[-1][:-1]].bit_length() - 1
        )
        probs = [
            1 / (vocab_size + 1),
            *(counts[ngram] / contexts[ngram[:-1]] for ngram in seen),
        ]
        score += math.log10(
            sum(weight * p for weight, p in zip(weights[bucket], probs))
        )
        base_score += math.log10(
            (counts[gram[2:]] + 1) / (contexts[()] + vocab_size + 1)
        )
        num_known += counts[gram[2:]] > 0
    return len(trigrams(text)), num_known, contexts[()], base_score, score


@pytest.mark.parametrize(
    ("tokens_per_task", "parcels"),
    [(10**6, 1024), (500, 1024), (1000, 2)],
    ids=["one shard", "many shards", "two relays"],
)
def test_scores_match_reference(spark, monkeypatch, tokens_per_task, parcels):
    monkeypatch.setattr(ngram_counts, "MOST_PARCELS", parcels)
    weights = []
    monkeypatch.setattr(
        language_model,
        "learn_weights",
        lambda *a: weights.append(learn_weights(*a)) or weights[0],
    )
    rows = [
        (n, generate_text(n % 30, 40), None) for n in range(40)
    ] + make_edge_case_rows()
    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 != 1, 3, 0.3, tokens_per_task
    )
    train_texts = [
        text
        for doc_id, text, _ in rows
        if doc_id is not None and math.fmod(doc_id, 4) != 1
    ]
    expected = [
        (doc_id or 0, *reference_scores(text, train_texts, weights[0]))
        for doc_id, text, _ in rows
    ]
    np.testing.assert_allclose(
        sorted(scored_df.fillna(0).collect()), sorted(expected), rtol=1e-9
    )


def test_block_fan_out_is_bounded_for_any_shard_count():
    hops = [
        ngram_counts.plan_hops(num_shards) for num_shards in (0, 1024, 100_000, 10**7)
    ]
    assert hops == [[1], [1024], [317, 317**2], [216, 216**2, 216**3]]
    hashes = np.unique(np.random.default_rng(0).integers(0, 2**64, 10**6, np.uint64))
    requester = pa.record_batch({"block": [0], "use": [1]})
    assert (
        len(
            ngram_counts.parcels(
                requester, hashes, np.ones(len(hashes), int), hops[2][0]
            )
        )
        == 317
    )


def test_beats_unigram_baseline_on_held_out_text_in_training_order(spark):
    cycle = [f"w{n}" for n in range(50)] * 2
    rows = [(n, " ".join(cycle[n % 50 : n % 50 + 30]), None) for n in range(200)]
    rows += [
        (-1, " ".join(cycle[5:45]), None),
        (-2, " ".join(reversed(cycle[5:45])), None),
    ]
    scored_df = score_documents(documents(spark, rows), F.col("doc_id") >= 0)
    backwards, forwards = scored_df.orderBy("doc_id").take(2)
    assert forwards.base_score == pytest.approx(backwards.base_score)
    assert (
        forwards.score > forwards.base_score / 5
        and backwards.score < backwards.base_score
    )


def test_expectation_maximisation_recovers_mixture_weights_per_bucket(spark):
    components = np.array([[0.9, 0.05, 0.05], [0.05, 0.9, 0.05], [0.05, 0.05, 0.9]])
    mixtures = {
        2 * FREQUENCY_CLASSES: [0.2, 0.3, 0.5],
        2 * FREQUENCY_CLASSES + 1: [0.6, 0.3, 0.1],
    }
    events = [
        (bucket, *word_probs.tolist(), round(10**6 * float(word_probs @ mixture)))
        for bucket, mixture in mixtures.items()
        for word_probs in components.T
    ]
    weights = learn_weights(
        spark.createDataFrame(events, ["bucket", "p0", "p1", "p2", "count"]), 2
    )
    np.testing.assert_allclose(
        weights[list(mixtures)], list(mixtures.values()), atol=0.01
    )
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    assert not weights[FREQUENCY_CLASSES : 2 * FREQUENCY_CLASSES, 2].any()


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(documents(spark, [(1, "a b", None)]), F.lit(False))
    assert [tuple(row) for row in scored_df.collect()] == [(1, 3, 0, 0, 0, 0)]
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0
