"""A generative label model for noisy binary labelling functions (LFs), fit without ground truth.

Given the latent label, each LF depends on at most one other. Expectation-maximisation learns both
the LF accuracies and their dependency structure (a Chow-Liu tree), so that LFs with correlated
errors are not counted as independent evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudo-counts by label and vote: an LF is assumed more likely to fire on positives than negatives.
PRIOR_VOTES = np.array([[1.0, 0.1], [1.0, 0.5]])


@dataclass(frozen=True)
class LabelModel:
    """Label model with conditional probabilities in ``tables[lf, label, parent's vote, vote]``.

    A root LF is its own parent.
    """

    positive_share: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        gold_labels: np.ndarray,
        num_iterations: int = 100,
    ) -> LabelModel:
        """Fit to distinct rows of 0/1 ``votes`` that occur ``counts`` times.

        ``known`` is the true label of a row, or NaN. Known rows anchor the meaning of the hidden
        label, and for that weigh at least as much as all the others together.
        """
        has_label = ~np.isnan(gold_labels)
        weights = counts.astype(float)
        if has_label.any():
            weights[~has_label] *= min(
                1, weights[has_label].sum() / max(1, weights[~has_label].sum())
            )
        posterior = 1 - 0.3 ** votes.sum(axis=1)
        for _ in range(num_iterations):
            model = cls._maximize(
                votes, weights, np.where(has_label, gold_labels, posterior)
            )
            posterior = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive label for each row of votes."""
        votes = votes.astype(int)
        lf_indices = np.arange(len(self.parents))
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])[
            lf_indices, votes[:, self.parents], votes
        ]
        log_odds = log_ratios.sum(axis=1) + np.log(
            self.positive_share / (1 - self.positive_share)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    @classmethod
    def _maximize(
        cls, votes: np.ndarray, weights: np.ndarray, posterior: np.ndarray
    ) -> LabelModel:
        label_weights = weights * np.stack([1 - posterior, posterior])
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        joint_counts = np.einsum(
            "yn,nia,njb->ijyab", label_weights, one_hot, one_hot, optimize=True
        )
        marginals = np.einsum("yn,nja->jya", label_weights, one_hot) + PRIOR_VOTES
        rates = marginals / marginals.sum(axis=2, keepdims=True)

        lf_indices = np.arange(votes.shape[1])
        parents = _fit_dependency_forest(joint_counts, np.log(2 + weights.sum()))
        tables = joint_counts[parents, lf_indices] + rates[:, :, None]
        tables[parents == lf_indices] = rates[parents == lf_indices, :, None]
        residuals = [
            np.sqrt(label_weights[y])[:, None] * (votes - rates[:, y, 1])
            for y in (0, 1)
        ]
        scatter = sum(residual.T @ residual for residual in residuals) + 1e-9 * np.eye(
            len(lf_indices)
        )
        return cls(
            positive_share=(label_weights[1].sum() + 1) / (weights.sum() + 3),
            parents=parents,
            tables=tables / tables.sum(axis=3, keepdims=True),
            accuracies=(marginals[:, 0, 0] + marginals[:, 1, 1])
            / marginals.sum(axis=(1, 2)),
            correlations=scatter
            / np.sqrt(np.outer(np.diag(scatter), np.diag(scatter))),
        )


def _fit_dependency_forest(joint_counts: np.ndarray, min_gain: float) -> np.ndarray:
    """Return parents in the spanning forest with maximum log-likelihood gain (Prim's algorithm)."""
    marginal_i = joint_counts.sum(axis=4, keepdims=True)
    marginal_j = joint_counts.sum(axis=3, keepdims=True)
    expected_counts = (
        marginal_i
        * marginal_j
        / np.maximum(marginal_i.sum(axis=3, keepdims=True), 1e-12)
    )
    gains = (
        joint_counts * np.log((joint_counts + 1e-12) / (expected_counts + 1e-12))
    ).sum(axis=(2, 3, 4))
    parents = np.arange(len(gains))
    unvisited = np.ones(len(gains), bool)
    best_gains = np.full(len(gains), min_gain)
    while unvisited.any():
        lf_index = np.argmax(np.where(unvisited, best_gains, -np.inf))
        unvisited[lf_index] = False
        improved = unvisited & (gains[lf_index] > best_gains)
        parents[improved], best_gains[improved] = lf_index, gains[lf_index, improved]
    return parents
