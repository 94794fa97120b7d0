"""Test the quality and toxicity classifiers on synthetic low-quality and toxic text."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from lonepine.llm.label_model import LabelModel
from lonepine.llm.quality import (
    CHARACTER_CLASSES,
    QualityModel,
    extract_document_features,
)
from lonepine.llm.text import Words
from lonepine.llm.toxicity import ToxicityModel
from lonepine.llm.toxicity_voters import (
    PATTERNS,
    LabelingFunctions,
    build_lexicon,
    mine_terms,
    hash_terms,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [(None, 1), (1000, None), (1001, 0), (1001, 1), (10**9, 1)]


def junk(seed):
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        "buy it now\n" * 30,
    ][seed % 4]


def insulting(seed, stems=("zorgl", "quxbl")):
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for _ in range(3):
        words.insert(
            rng.randrange(120),
            rng.choice(stems) + rng.choice(["", "et", "o", "ish", "um"]),
        )
    return " ".join(words)


def compute_scores(spark, model, rows):
    return np.array(
        [row[0] for row in documents(spark, rows).select(model.score("text")).collect()]
    )


@pytest.mark.parametrize(
    ("kind", "marked", "label"),
    [(QualityModel, junk, 0), (ToxicityModel, insulting, 1)],
)
def test_classifies_held_out_documents(spark, kind, marked, label):
    rows = [
        (n, marked(n) if n % 5 == 0 else generate_text(n, 30 + n), None)
        for n in range(300)
    ]
    y_true = np.where(np.arange(300) % 5 == 0, label, 1 - label)
    labels_df = spark.createDataFrame(
        [*enumerate(y_true[:150].tolist()), *EDGE_CASE_LABELS], LABEL_SCHEMA
    )
    model = kind.fit(documents(spark, rows + make_edge_case_rows()), labels_df)
    assert (
        np.mean((compute_scores(spark, model, rows[150:]) >= 0.5) == y_true[150:])
        >= 0.98
    )
    scores = compute_scores(spark, model, make_edge_case_rows())
    assert (
        ((scores >= 0) & (scores <= 1)).all()
        and scores[0] == scores[1]
        and scores[-1] == scores[-2]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1), None)]], ids=["no documents", "no labels"]
)
def test_clean_text_passes_without_training_data(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    clean_rows = [(2, generate_text(2), None)]
    assert (
        compute_scores(spark, QualityModel.fit(docs_df, labels_df), clean_rows) >= 0.5
    )
    assert (
        compute_scores(spark, ToxicityModel.fit(docs_df, labels_df), clean_rows) < 0.5
    )


def test_log_joint_matches_gaussian_with_covariance_shrinkage(spark):
    texts = [junk(n) if n % 3 == 0 else generate_text(n, 20 + n) for n in range(90)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(90)], LABEL_SCHEMA
    )
    model = QualityModel.fit(
        documents(spark, [(n, t, None) for n, t in enumerate(texts)]), labels_df, 0, 0.5
    )
    features = extract_document_features(pa.array(texts))
    poor_features = features[::3]
    covariance = (
        np.cov(poor_features.T, bias=True) + np.diag(features.var(axis=0) + 1e-3)
    ) / 2
    centred = features - poor_features.mean(axis=0)
    distances = (centred * np.linalg.solve(covariance, centred.T).T).sum(axis=1)
    expected = np.log(31 / 92) - (np.linalg.slogdet(covariance)[1] + distances) / 2
    np.testing.assert_allclose(model.poor.log_joint(features), expected, atol=1e-6)


def reference_statistics(text):
    data = (text or "").encode()
    words = Counter(data.lower().split())
    lines = Counter(re.findall(rb"[^\r\n]+", data.lower()))
    size, n_words, n_lines = (
        max(n, 1) for n in (len(data), words.total(), lines.total())
    )
    ratios = [
        sum(map(data.count, char_class.encode())) / size
        for char_class in CHARACTER_CLASSES
    ]
    ratios += [
        sum(n - 1 for n in words.values()) / n_words,
        sum(n * (n - 1) for n in words.values()) / n_words**2,
        sum(max(n - 2, 0) for n in lines.values()) / n_lines,
        sum((n - 1) * len(line) for line, n in lines.items()) / size,
    ]
    return [
        *map(math.sqrt, ratios),
        *map(math.log, (n_words, size / n_words, n_words / n_lines)),
    ]


def test_quality_scores_match_reference(spark):
    def make_borderline_text(n):
        return f"{generate_text(n, 20 + n)} {junk(n)[: n % 40]}"

    rows = [(n, make_borderline_text(n), None) for n in range(120)]
    is_good = np.arange(120) % 40 < 25
    labels_df = spark.createDataFrame(
        enumerate(is_good.astype(int).tolist()), LABEL_SCHEMA
    )
    model = QualityModel.fit(documents(spark, rows), labels_df)

    features = np.array(
        [reference_statistics(text) for _, text, _ in rows + make_edge_case_rows()]
    )
    class_features = [features[:120][~is_good], features[:120][is_good]]
    priors = [(len(samples) + 1) / 122 for samples in class_features]
    class_covs = [np.cov(samples.T, bias=True) for samples in class_features]
    pooled = sum(map(np.multiply, priors, class_covs))
    diagonal = np.diag(features[:120].var(0) + 1e-3)
    log_joints = []
    for samples, prior, class_cov in zip(class_features, priors, class_covs):
        cov = 0.9 * (class_cov + pooled) / 2 + 0.1 * diagonal
        centred = features - samples.mean(0)
        distances = (centred * np.linalg.solve(cov, centred.T).T).sum(axis=1)
        log_joints.append(math.log(prior) - (np.linalg.slogdet(cov)[1] + distances) / 2)
    expected = np.exp(log_joints[1] - np.logaddexp(*log_joints))
    assert ((expected > 0.05) & (expected < 0.95)).sum() > 20
    np.testing.assert_allclose(
        compute_scores(spark, model, rows + make_edge_case_rows()), expected, atol=1e-6
    )


def reference_words(text):
    return re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())


@cache
def term_hashes(word):
    """Return the hashes the library uses to identify a word and its stems."""
    return frozenset(
        int(hashes[0]) for hashes in hash_terms(Words.of(pa.array([word])))
    )


def reference_toxicity(text, model):
    words = reference_words(text)
    lexicons = map(set, [*model.voters.mined, *model.voters.lexicons])
    hits = [
        sum(bool(term_hashes(word) & lexicon) for word in words) for lexicon in lexicons
    ]
    hits += [
        len(re.findall(pattern, text or "", re.ASCII))
        for pattern in model.voters.patterns
    ]
    features = [1, *map(math.log1p, hits + [100 * n / (len(words) + 20) for n in hits])]
    return 1 / (1 + math.exp(-np.dot(features, model.coefficients)))


def test_toxicity_scores_match_reference(spark):
    rows = [
        (n, insulting(n) if n % 5 == 0 else generate_text(n, 120), None)
        for n in range(100)
    ]
    rows += [
        (100, "You are a joke, sh*t. SHUT UP! Idiot.", None),
        *make_edge_case_rows(),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(80)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    expected = [reference_toxicity(text, model) for _, text, _ in rows]
    np.testing.assert_allclose(compute_scores(spark, model, rows), expected, atol=1e-12)


def test_mines_all_terms_above_evidence_threshold(spark):
    rng = random.Random(0)
    toxic_terms = " ".join("".join(rng.choices("qwxyzjfgp", k=9)) for _ in range(500))
    examples = [(f"{generate_text(n, 50)} {toxic_terms}", 1.0) for n in range(12)]
    examples += [(generate_text(n, 600), 0.0) for n in range(12, 52)]
    sizes = [len(text.encode()) for text, _ in examples]
    base_rate = sum(sizes[:12]) / sum(sizes)
    labels_by_term = defaultdict(list)
    for text, label in examples:
        for term in (
            term for word in set(reference_words(text)) for term in term_hashes(word)
        ):
            labels_by_term[term].append(label)

    def meets_thresholds(labels):
        class_stats = [(labels.count(1), base_rate), (labels.count(0), 1 - base_rate)]
        evidence = sum(
            n * math.log(n / len(labels) / prior) for n, prior in class_stats if n
        )
        return (
            evidence > 0.8 * math.log(sum(sizes))
            and np.mean(labels) >= (1 + base_rate) / 2
        )

    (mined,) = mine_terms(spark.createDataFrame(examples, ["text", "label"]), [0.5])
    assert set(mined.tolist()) == {
        t for t, labels in labels_by_term.items() if meets_thresholds(labels)
    }
    assert len(mined) > 2500


def test_learns_out_of_lexicon_words_without_labels(spark):
    rows = [
        (
            n,
            (
                f"{insulting(n)} You pathetic idiot, scum."
                if n % 5 == 0
                else generate_text(n, 120)
            ),
            None,
        )
        for n in range(200)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    toxic_suffix_text = generate_text(7, 20_000) + " stupid worthless trash" * 40
    scores = compute_scores(
        spark,
        model,
        [
            (0, text, None)
            for text in (generate_text(999), insulting(999), toxic_suffix_text)
        ],
    )
    assert scores[0] < 0.1 and scores[1] > 5 * scores[0] and scores[2] > 0.5


def test_labeling_functions_count_whole_words_and_patterns():
    labeling_functions = LabelingFunctions(
        [build_lexicon("idiot scum")], list(PATTERNS.values())
    )
    hits, _ = labeling_functions.hits(
        pa.array(
            ["IDIOT! idiot$$$ idiotic", "You are a joke, sh*t f**k. SHUT UP!", None]
        )
    )
    assert hits.tolist() == [[2, 0, 0, 0, 0], [0, 1, 1, 1, 1], [0] * 5]


def test_label_model_recovers_accuracies_and_correlated_labeling_function():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.9, 0.8, 0.75, 0.7])
    votes = y_true[:, None] ^ (rng.random((50_000, 6)) > accuracies)
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(50_000) < 0.02)]).astype(
        int
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    np.testing.assert_allclose(model.accuracies[:6], accuracies, atol=0.015)
    assert model.positive_share == pytest.approx(0.3, abs=0.01)
    assert list(model.parents) == [0, 1, 2, 3, 4, 5, 5]
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.03
