"""Weak supervision: a generative model of noisy labeling functions, and logistic regression on its inferred labels.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016).
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

# Priors as (negative, positive): the class balance, and how often a labeling function fires in each class.
_CLASS_PRIORS = np.array([0.9, 0.1])
_FIRING_RATES = np.array([0.01, 0.3])
_PRIOR_WEIGHT = 1.0


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes: each labeling function (LF) depends on the class and one parent LF (-1 for none).

    `parents` defines the tree that explains the most within-class correlation between LFs, so redundant LFs are not
    double-counted. `firing[c, v, p]` is the probability that LF v fires in class c, given that its parent does not
    fire (p = 0) or fires (p = 1). `accuracies` is the probability that each LF is correct when it fires.
    """

    class_shares: np.ndarray
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 50
    ) -> "LabelModel":
        """Fit by expectation-maximization on distinct rows of 0/1 `votes`. Labeled rows keep their known class."""
        positive_probs = np.clip(votes.sum(axis=1) / 3, 0, 1) ** 2
        for _ in range(rounds):
            positive_probs = np.where(labels == UNLABELLED, positive_probs, labels)
            model = cls._maximise(
                votes.astype(float),
                np.array([1 - positive_probs, positive_probs]) * counts,
            )
            positive_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        firing_probs = self.firing[
            :,
            np.arange(len(self.parents)),
            _parent_votes(votes, self.parents).astype(int),
        ]
        log_likelihoods = np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(
            axis=2
        )
        log_joint_neg, log_joint_pos = (
            log_likelihoods + np.log(self.class_shares)[:, None]
        )
        return logistic(log_joint_pos - log_joint_neg)

    @classmethod
    def _maximise(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        class_totals = weights.sum(axis=1) + _PRIOR_WEIGHT * _CLASS_PRIORS
        centered = votes - (weights @ votes / class_totals[:, None])[:, None]
        covariances = (centered * weights[..., None]).transpose(
            0, 2, 1
        ) @ centered + np.eye(votes.shape[1])
        std_devs = np.sqrt(covariances.sum(axis=0).diagonal())
        correlations = covariances.sum(axis=0) / np.outer(std_devs, std_devs)
        parents = _build_max_spanning_tree(np.abs(correlations))

        parent_fires = _parent_votes(votes, parents)
        firing_probs = [
            (weights @ (votes * mask) + _PRIOR_WEIGHT * _FIRING_RATES[:, None])
            / (weights @ mask + _PRIOR_WEIGHT)
            for mask in (1 - parent_fires, parent_fires)
        ]
        false_pos, true_pos = weights @ votes + _PRIOR_WEIGHT / 2
        return cls(
            class_totals / class_totals.sum(),
            parents,
            np.stack(firing_probs, axis=2),
            true_pos / (true_pos + false_pos),
            correlations,
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each vertex's parent in a maximum spanning tree rooted at vertex 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), edge_weights, -1).argmax(),
            len(edge_weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class Features:
    """A design matrix: `dense` columns, then `width` sparse indicator columns that are 1 at (`rows`, `columns`)."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, sparse_weights = np.split(weights, [self.dense.shape[1]])
        return (self.dense * dense_weights).sum(axis=1) + np.bincount(
            self.rows, sparse_weights[self.columns], len(self.dense)
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            (
                values @ self.dense,
                np.bincount(self.columns, values[self.rows], self.width),
            )
        )


def fit_logistic(
    features: Features,
    targets: np.ndarray,
    initial_weights: np.ndarray,
    steps: int = 500,
) -> np.ndarray:
    """Minimize cross-entropy against soft labels, plus half the squared L2 distance from `initial_weights`.

    Features must be non-negative so their row sums bound the curvature, keeping accelerated gradient descent stable.
    """
    curvature = (
        features.transposed_times(features.times(np.ones_like(initial_weights))) / 4 + 1
    )
    weights = prev_weights = initial_weights
    for step in range(steps):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        gradient = (
            features.transposed_times(logistic(features.times(lookahead)) - targets)
            + lookahead
            - initial_weights
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
    return weights
