"""Tree-structured conditional random field with sum-product message passing and maximum-likelihood training."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from proofmill.llm.batches import sizes_to_offsets

_BATCH_TREES = 40


@dataclass(frozen=True)
class Forest:
    """Node arrays for a set of trees. Roots have parent -1. Each column of `features` holds one index per node."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def joining(cls, forests: Sequence["Forest"]) -> "Forest":
        offsets = sizes_to_offsets([len(forest.parents) for forest in forests])
        parents = [
            np.where(forest.parents < 0, -1, forest.parents + offset)
            for forest, offset in zip(forests, offsets)
        ]
        depths, features = zip(
            *((forest.depths, forest.features) for forest in forests)
        )
        return cls(
            np.concatenate(parents), np.concatenate(depths), np.concatenate(features)
        )

    def levels(self) -> list[np.ndarray]:
        """Group non-root nodes by depth, so message passing at each level can be vectorized across trees."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TreeModel:
    """Tree CRF with log potentials `node_weights[feature, state]` and `edge_weights[parent_state, child_state]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's exact marginal distribution and the expected edge count for each pair of states."""
        potentials = np.exp(self.edge_weights)
        levels = forest.levels()
        log_beliefs = sum(
            self.node_weights.take(column, axis=0) for column in forest.features.T
        )
        for level in reversed(levels):
            np.add.at(
                log_beliefs,
                forest.parents[level],
                np.log(_softmax(log_beliefs[level]) @ potentials.T),
            )

        marginals = _softmax(log_beliefs)
        edge_counts = np.zeros_like(potentials)
        for level in levels:
            upward = marginals[level]
            downward = marginals[forest.parents[level]] / (upward @ potentials.T)
            marginals[level] = upward * (downward @ potentials)
            edge_counts += potentials * (downward.T @ upward)
        return marginals, edge_counts

    @classmethod
    def fit(
        cls,
        forests: Sequence[Forest],
        labels: Sequence[np.ndarray],
        num_features: int,
        num_states: int,
        steps: int = 600,
    ) -> "TreeModel":
        """Maximize the regularized log-likelihood of fully labeled trees with mini-batch Adam."""
        num_batches = math.ceil(len(forests) / _BATCH_TREES)
        batches = [
            (
                Forest.joining(forests[i::num_batches]),
                np.concatenate(labels[i::num_batches]),
            )
            for i in range(num_batches)
        ]
        weights = np.zeros((num_features + num_states, num_states))
        model = cls(weights[:num_features], weights[num_features:])
        moment1 = 0.0
        moment2 = 0.0
        for step, (forest, batch_labels) in enumerate(islice(cycle(batches), steps), 1):
            gradient = model.gradient(forest, batch_labels) - weights / num_batches
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            learning_rate = 0.2 * (1 - step / (steps + 1))
            weights += (
                learning_rate
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 0.1)
            )
        return model

    def gradient(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts), node weight rows before edge rows."""
        (num_features, num_states), (marginals, edge_counts) = (
            self.node_weights.shape,
            self.marginals(forest),
        )
        observed = np.eye(num_states)[labels]
        has_parent = forest.parents >= 0
        errors = np.repeat(observed - marginals, forest.features.shape[1], axis=0)
        node_grad = np.column_stack(
            [
                np.bincount(forest.features.ravel(), error, num_features)
                for error in errors.T
            ]
        )
        return np.vstack(
            (
                node_grad,
                observed[forest.parents[has_parent]].T @ observed[has_parent]
                - edge_counts,
            )
        )
