"""Score texts for toxicity using weak supervision (based on Ratner et al., 2016).

Labeling functions (seed lexicons, regex patterns, and lexicons mined from any available labels)
vote on every document. A generative label model turns the votes into posterior labels. A logistic
regression is trained on those labels, using features from the labeling functions and from extra
terms mined from the posterior labels, so it also detects texts on which no labeling function fires.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lonepine.functions.values import hash_to_uniform
from lonepine.llm.arrays import flatten_list_array, matrix_to_list_array
from lonepine.llm.label_model import LabelModel
from lonepine.llm.rows import DOCUMENT_KEY, get_consistent_labels, document_key, store
from lonepine.llm.text import make_text_udf
from lonepine.llm.toxicity_voters import (
    PATTERNS,
    SEED_LEXICONS,
    LabelingFunctions,
    build_lexicon,
    mine_terms,
)
from lonepine.sources.scratch import scratch_scope

# Two labeling functions per threshold, plus seeds and patterns, give 17, or 2^17 vote combinations.
PURITY_THRESHOLDS = (0.9, 0.7, 0.5)
RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the match counts of ``voters``, and the label model used to train it."""

    voters: LabelingFunctions
    coefficients: np.ndarray
    label_model: LabelModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> ToxicityModel:
        """Fit the model on ``docs`` and ``labels`` (doc_id, label; 1 is toxic), which may be empty.

        The label model is fitted on the votes for all documents. Lexicons are mined from at most
        ``max_examples`` labeled documents, and the same limit applies to the classifier's sample of
        posterior-labeled documents. Null and conflicting labels are ignored.
        """
        with scratch_scope():
            known_labels = store(get_consistent_labels(labels))
            labeled_docs = docs.select("doc_id", *document_key()).join(
                known_labels, "doc_id"
            )
            examples = _sample_examples(docs, labeled_docs, max_examples)
            mined = mine_terms(examples, PURITY_THRESHOLDS)
            split_lexicons = [terms[offset::2] for terms in mined for offset in (0, 1)]
            seeds = [build_lexicon(words) for words in SEED_LEXICONS.values()]
            labeling_fns = LabelingFunctions(
                seeds, list(PATTERNS.values()), split_lexicons
            )

            label_model, posteriors = _posterior_labels(
                docs, known_labels, labeling_fns
            )
            examples = _sample_examples(docs, posteriors, max_examples)
            expanded = mine_terms(examples, PURITY_THRESHOLDS)
            labeling_fns = LabelingFunctions(
                [*seeds, np.concatenate(seeds)],
                labeling_fns.patterns,
                [*mined, *expanded],
            )
            return cls(
                labeling_fns, _fit_classifier(examples, labeling_fns), label_model
            )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as empty."""
        labeling_fns = self.voters
        coefficients = self.coefficients

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _logistic((_features(texts, labeling_fns) * coefficients).sum(axis=1))
            )

        return make_text_udf(predict_proba, "double")(text)


def _sample_examples(
    docs: DataFrame, labeled_docs: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of (text, label). At most ``max_examples`` keys are broadcast."""
    label = F.max(F.col("label").cast("double")).alias("label")
    labels_by_key = store(labeled_docs.groupBy(*DOCUMENT_KEY).agg(label))
    uniform_hash = hash_to_uniform(F.xxhash64(*DOCUMENT_KEY))
    sampled_keys = (
        labels_by_key.filter(
            uniform_hash * labels_by_key.count() < 2 * max_examples + 100
        )
        .orderBy(uniform_hash)
        .limit(max_examples)
    )
    sampled_docs = docs.select(*document_key(), "text").join(
        F.broadcast(sampled_keys), DOCUMENT_KEY
    )
    return store(sampled_docs.dropDuplicates(DOCUMENT_KEY).select("text", "label"))


def _posterior_labels(
    docs: DataFrame, known_labels: DataFrame, labeling_fns: LabelingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on the counts of each vote combination, then label every document."""
    bit_masks = 1 << np.arange(len(labeling_fns))
    pack_votes = make_text_udf(
        lambda texts: pa.array(labeling_fns.votes(texts) @ bit_masks), "long"
    )
    doc_votes = docs.select(
        "doc_id", *document_key(), pack_votes("text").alias("ballot")
    )
    doc_votes = store(doc_votes.join(known_labels, "doc_id", "left"))

    def unpack_votes(packed_votes: pa.Array) -> np.ndarray:
        return np.sign(packed_votes.to_numpy()[:, None] & bit_masks)

    vote_counts = doc_votes.groupBy("ballot", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    model = LabelModel.fit(
        unpack_votes(vote_counts["ballot"]),
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
    )

    @F.arrow_udf("double")
    def compute_posterior(packed_votes: pa.Array) -> pa.Array:
        return pa.array(model.posterior(unpack_votes(packed_votes)))

    return model, doc_votes.withColumn(
        "label", F.coalesce("label", compute_posterior("ballot"))
    )


def _features(texts: pa.Array, labeling_fns: LabelingFunctions) -> np.ndarray:
    """Return an intercept, plus log1p of each labeling function's hits and hits per 100 words."""
    hits, word_counts = labeling_fns.hits(texts)
    density = 100 * hits / (word_counts[:, None] + 20)
    return np.column_stack([np.ones(len(texts)), np.log1p(hits), np.log1p(density)])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_classifier(examples: DataFrame, labeling_fns: LabelingFunctions) -> np.ndarray:
    """Fit a ridge logistic regression to the bounded sample's soft labels using Newton's method."""
    extract_features = make_text_udf(
        lambda texts: matrix_to_list_array(_features(texts, labeling_fns)),
        "array<double>",
    )
    sample = examples.select(
        extract_features("text").alias("features"), "label"
    ).toArrow()
    empty_text_features = _features(pa.array([""]), labeling_fns)
    # Add one empty, non-toxic example so the model predicts non-toxic without training data.
    features = np.vstack(
        [
            flatten_list_array(sample["features"])[0].reshape(
                -1, empty_text_features.shape[1]
            ),
            empty_text_features,
        ]
    )
    labels = np.append(sample["label"].to_numpy(), 0)
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _logistic(features @ coefficients)
        hessian = (features.T * predicted * (1 - predicted)) @ features
        hessian += RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - RIDGE_PENALTY * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients.round(6)
