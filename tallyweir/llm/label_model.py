"""Generative label model that combines votes from noisy labeling functions (LFs) into probabilistic labels.

Based on data programming (Ratner et al., 2016). Each LF fires or abstains at a rate that depends on the latent
label and at most one other LF. These dependencies form a Chow-Liu forest, so two LFs that always agree count
as one. The rates and forest are learnt by expectation maximisation (EM) from the counts of each vote pattern.
Known labels are optional and treated as observed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Pseudocounts by label and vote: an LF is assumed to fire on positives and rarely on negatives.
_PRIOR_COUNTS = np.array([[1.98, 0.02], [1.4, 0.6]])
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `rates[lf, label, parent_vote, vote]` is the conditional probability of a vote. Root LFs have parent -1.
    `precisions` holds each LF's estimated precision, and `correlations` holds the residual correlations
    between LFs after conditioning on the label.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        votes = votes.astype(np.intp)
        log_likelihood_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        prior_log_odds = np.log(self.prevalence / (1 - self.prevalence))
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(votes.shape[1]), parent_votes, votes].sum(
                axis=1
            )
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_precisions: np.ndarray,
) -> LabelModel:
    """Fit the model to rows of 0/1 `votes` weighted by `counts`, with `labels` of 0, 1 or NaN for unknown.

    `initial_precisions` estimates each LF's precision and is only used to initialise EM. Dependencies are added
    one at a time, each after the rates have converged. Adding them earlier would explain away the agreement
    between LFs that identifies the label.
    """
    posterior = 1 - 0.99 * np.prod(1 - votes * initial_precisions, axis=1)
    parents = np.full(votes.shape[1], -1)
    while True:
        for _ in range(_MAX_ITERATIONS):
            p_positive = np.where(np.isnan(labels), posterior, labels)
            observed, expected = _pair_counts(
                votes, np.stack([counts * (1 - p_positive), counts * p_positive])
            )
            model = _estimate_parameters(observed, expected, parents)
            posterior, previous = model.posterior(votes), posterior
            if np.abs(posterior - previous).max(initial=0) < 1e-4:
                break
        gains = (observed * np.log((observed + 1e-12) / (expected + 1e-12))).sum(
            axis=(2, 3, 4)
        )
        parents = _add_best_edge(parents, gains, least_gain=np.log(counts.sum() + 2))
        if parents is None:
            return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _pair_counts(
    votes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted counts by LF pair, label and vote pair, both observed and expected under independence."""
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_lfs)
        .astype(float)
    )
    observed = np.stack([(one_hot * weight[:, None]).T @ one_hot for weight in weights])
    observed = observed.reshape(2, n_lfs, 2, n_lfs, 2).transpose(1, 3, 0, 2, 4)
    totals = observed.sum(axis=(3, 4), keepdims=True)
    return observed, observed.sum(4, keepdims=True) * observed.sum(3, keepdims=True) / (
        totals + 1e-12
    )


def _estimate_parameters(
    observed: np.ndarray, expected: np.ndarray, parents: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(len(parents))
    marginal_counts = observed[lf_indices, lf_indices].sum(axis=2)
    marginal_rates = (marginal_counts + _PRIOR_COUNTS) / (
        marginal_counts + _PRIOR_COUNTS
    ).sum(axis=2, keepdims=True)
    smoothed_counts = (
        np.where(parents[:, None, None, None] < 0, 0, observed[parents, lf_indices])
        + marginal_rates[:, :, None]
    )
    covariances = (observed - expected)[:, :, :, 1, 1].sum(axis=2)
    std_devs = np.sqrt(np.diag(covariances).clip(min=1e-9))
    return LabelModel(
        prevalence=(marginal_counts[0, 1].sum() + 0.1) / (marginal_counts[0].sum() + 1),
        parents=parents,
        rates=smoothed_counts / smoothed_counts.sum(axis=3, keepdims=True),
        precisions=marginal_counts[:, 1, 1]
        / marginal_counts[:, :, 1].sum(axis=1).clip(min=1e-9),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _add_best_edge(
    parents: np.ndarray, gains: np.ndarray, least_gain: float
) -> np.ndarray | None:
    """Return the forest with the best edge between two trees added, or None if no likelihood gain exceeds `least_gain`."""

    def path_to_root(node: int) -> list[int]:
        return [node, *path_to_root(parents[node])] if node >= 0 else []

    paths = [path_to_root(node) for node in range(len(parents))]
    candidate_edges = [
        (u, v)
        for u, v in combinations(range(len(parents)), 2)
        if paths[u][-1] != paths[v][-1]
    ]
    best_edge = max(candidate_edges, key=lambda edge: gains[edge], default=None)
    if best_edge is None or gains[best_edge] <= least_gain:
        return None
    # Attach the second node's tree under the first node, reversing the path to its old root.
    new_parents = parents.copy()
    path = paths[best_edge[1]]
    new_parents[path] = [best_edge[0], *path[:-1]]
    return new_parents
