"""A conditional random field on trees, with exact marginals by sum-product message passing.

A node is in state 1 if its subtree contains main content, and in state 0 otherwise. Its features
determine two potentials: a pairwise potential over the parent's state and its own, and a unary
potential for state 1 based on its text. The unary term is weighted by the node's fraction of the
page's text, so messages on very long pages are no stronger than those on the training pages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesteward.llm.arrays import minimize, runs, sigmoid

TREE_SCHEMA = "parents array<int>, depths array<int>, shares array<double>, features array<array<int>>"

_WEIGHT_DECAY = 0.1


class Forest:
    """A batch of trees flattened into node arrays, so message passing is vectorized per level."""

    def __init__(self, trees: pa.Table):
        sizes = pc.list_value_length(trees["parents"]).to_numpy()
        parents, depths, self.shares = (
            pc.list_flatten(trees[name]).to_numpy()
            for name in ("parents", "depths", "shares")
        )
        self.size = len(parents)
        # All roots share one virtual parent, which has the last index and is always in state 1.
        self.parents = np.where(
            depths, parents + np.repeat(np.cumsum(sizes) - sizes, sizes), -1
        )
        by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(by_depth, runs(depths[by_depth])[0][1:])
        features = pc.list_flatten(trees["features"])
        self.feature_nodes = pc.list_parent_indices(features).to_numpy()
        self.features = pc.list_flatten(features).to_numpy().astype(np.intp)

    def edge_marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Compute edge marginals from log-potentials indexed ``[node, parent state, state]``."""
        incoming = np.zeros((self.size + 1, 2))
        upward = np.empty((self.size, 2))
        for level in reversed(self.levels):
            joint = log_potentials[level] + incoming[level, None, :]
            upward[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            np.add.at(incoming, self.parents[level], upward[level])

        marginals = np.exp(log_potentials + incoming[:-1, None, :] - upward[:, :, None])
        beliefs = np.tile([0.0, 1.0], (self.size + 1, 1))
        for level in self.levels:
            marginals[level] *= beliefs[self.parents[level], :, None]
            beliefs[level] = marginals[level, 0] + marginals[level, 1]
        return marginals


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with three rows of feature weights: parent state 0, parent state 1 and unary."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, forest: Forest, states: np.ndarray, num_buckets: int, steps: int = 80
    ) -> "TreeModel":
        """Fit the weights by maximizing the conditional likelihood of the observed states."""
        observed = np.zeros((forest.size, 2, 2))
        observed[
            np.arange(forest.size), np.append(states, 1)[forest.parents], states
        ] = 1

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            scores = cls(weights)._scores(forest)
            residuals = (
                forest.edge_marginals(_log_potentials(scores, forest.shares)) - observed
            )
            state_one = residuals[:, :, 1]
            pairwise_grads = state_one - sigmoid(scores[:, :2]) * (
                residuals[:, :, 0] + state_one
            )
            weight_grads = [
                np.bincount(
                    forest.features, node_grads[forest.feature_nodes], num_buckets
                )
                for node_grads in (
                    *pairwise_grads.T,
                    forest.shares * state_one.sum(axis=1),
                )
            ]
            return np.array(weight_grads) + _WEIGHT_DECAY * weights

        return cls(
            minimize(compute_gradient, np.zeros((3, num_buckets)), steps, rate=0.3)
        )

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of state 1, given its whole tree."""
        marginals = forest.edge_marginals(
            _log_potentials(self._scores(forest), forest.shares)
        )
        return marginals[:, 0, 1] + marginals[:, 1, 1]

    def _scores(self, forest: Forest) -> np.ndarray:
        nodes = forest.feature_nodes
        features = forest.features
        return np.column_stack(
            [np.bincount(nodes, w[features], forest.size) for w in self.weights]
        )


def _log_potentials(scores: np.ndarray, text_fractions: np.ndarray) -> np.ndarray:
    pairwise = scores[:, :2]
    unary = scores[:, 2:] * text_fractions[:, None]
    state_zero = -np.logaddexp(0, pairwise)
    return np.stack([state_zero, state_zero + pairwise + unary], axis=2)
