"""Classify documents by quality with a regularised quadratic discriminant (Friedman, 1989).

Each class is a Gaussian over transformed document-level features. Its covariance is shrunk towards
the pooled covariance and the diagonal of the overall covariance. This keeps it invertible on small
samples and stops a feature with near-zero variance in one class from dominating the score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lonepine.llm.arrays import list_array_to_matrix, matrix_to_list_array
from lonepine.llm.rows import get_consistent_labels, store
from lonepine.llm.text import LINE_BREAKS, Words, make_text_udf, to_utf8_buffers
from lonepine.sources.scratch import scratch_scope

# Character classes whose relative frequencies are features: uppercase letters, digits, sentence
# terminators, clause punctuation, exclamation marks, column separators, and other symbols.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:",
    "!",
    "|\t",
    "#$%&*+<=>@[\\]^_`{}~",
)

NUM_FEATURES = len(CHARACTER_CLASSES) + 7


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, using log(size) and sqrt(ratio) to approximate normality."""
    data, offsets = to_utf8_buffers(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    words = Words.of(texts)
    lines = Words.of(texts, LINE_BREAKS)
    n_bytes, n_words, n_lines = (
        np.maximum(n, 1) for n in (np.diff(offsets), words.counts, lines.counts)
    )
    ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / n_bytes
        for chars in CHARACTER_CLASSES
    ]

    text_idx, _, counts = words.tally(words.hashes())
    ratios.append(np.bincount(text_idx, counts - 1, len(texts)) / n_words)
    ratios.append(
        np.bincount(text_idx, counts * (counts - 1.0), len(texts)) / n_words**2
    )
    text_idx, line_idx, counts = lines.tally(lines.hashes())
    # A line can legitimately appear twice, as a header and a footer.
    excess = np.maximum(counts - 2, 0)
    ratios.append(np.bincount(text_idx, excess, len(texts)) / n_lines)
    ratios.append(
        np.bincount(text_idx, (counts - 1) * lines.lengths[line_idx], len(texts))
        / n_bytes
    )
    return np.column_stack(
        [*np.sqrt(ratios), *np.log([n_words, n_bytes / n_words, n_words / n_lines])]
    )


@dataclass(frozen=True)
class Gaussian:
    """Gaussian model of one class. ``whitening`` is the inverse Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        mahalanobis = np.square(whitened).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2

    def posterior(self, features: np.ndarray, against: Gaussian) -> np.ndarray:
        """Return the probability that each row belongs to this class rather than ``against``."""
        log_odds = self.log_joint(features) - against.log_joint(features)
        # Round off floating-point noise from Spark summing the moments in nondeterministic order.
        return np.exp(-np.logaddexp(0, -log_odds.round(6)))


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary quality classifier with one Gaussian per class."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        shrinkage: float = 0.1,
    ) -> QualityModel:
        """Fit on all ``docs`` that ``labels`` (doc_id, label) marks as good (1) or poor (0).

        Null and conflicting labels are ignored, and documents are not deduplicated. If either
        class has no examples, every text is scored with the smoothed prior of the good class.
        """
        features_udf = make_text_udf(
            lambda texts: matrix_to_list_array(extract_document_features(texts)),
            "array<double>",
        )
        features = docs.select("doc_id", features_udf("text").alias("statistics"))
        with scratch_scope():
            # Materialize: two Python steps in a task would double each executor's long-lived workers.
            examples = store(
                features.join(get_consistent_labels(labels), "doc_id").drop("doc_id")
            )
            moments = _compute_class_moments(examples)
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from ``moments``, the per-class sums of outer products of (1, features)."""
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            moments = np.zeros_like(moments)
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=priors)
        diagonal_cov = np.diag(
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-3
        )
        gaussians = []
        for prior, mean, covariance in zip(priors, means, covariances):
            blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
            factor = np.linalg.cholesky(
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            )
            gaussians.append(Gaussian(np.log(prior), mean, np.linalg.inv(factor)))
        return cls(*gaussians)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality. Null text is treated as empty."""
        return make_text_udf(
            partial(_predict_good_probability, self.poor, self.good), "double"
        )(text)


def _predict_good_probability(
    poor: Gaussian, good: Gaussian, texts: pa.Array
) -> pa.Array:
    return pa.array(good.posterior(extract_document_features(texts), against=poor))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / max(moments[0, 0], 1)
    return scaled[0, 1:], scaled[1:, 1:] - np.outer(scaled[0, 1:], scaled[0, 1:])


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    shape = (2, NUM_FEATURES + 1, NUM_FEATURES + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = np.insert(
                list_array_to_matrix(batch["statistics"]), 0, 1, axis=1
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, part double")
    moments = np.zeros(shape)
    for flat_idx, total in partial_sums.groupBy("cell").sum("part").collect():
        moments.flat[flat_idx] = total
    return moments
