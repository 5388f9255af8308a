"""A binary tree-structured conditional random field (CRF) with exact marginals and maximum likelihood training."""

from typing import NamedTuple

import numpy as np


class Forest:
    """Trees packed into one array so that message passing takes one step per level. A root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.is_root = parents, depths == 0
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )[1:]
        self.trees = self.is_root.cumsum() - 1
        self.roots = np.flatnonzero(self.is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor (including itself), falling back to its root."""
        ancestors = np.arange(len(flags))
        for nodes in self.levels:
            ancestors[nodes] = np.where(
                flags[nodes], nodes, ancestors[self.parents[nodes]]
            )
        return ancestors

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the first node with the maximum value in each tree, if that value is positive."""
        max_nodes = np.flatnonzero(
            (values == np.maximum.reduceat(values, self.roots)[self.trees])
            & (values > 0)
        )
        flags = np.zeros(len(values), bool)
        flags[max_nodes[np.unique(self.trees[max_nodes], return_index=True)[1]]] = True
        return flags


class Graph(NamedTuple):
    """A forest with one row of ``features`` per node and the type of each node's parent edge in ``kinds``."""

    forest: Forest
    features: np.ndarray
    kinds: np.ndarray


class TreeModel(NamedTuple):
    """CRF log potentials: unary ``features @ weights`` for state 1, and pairwise ``couplings[kind, parent, child]``.

    Roots are clamped to state 1.
    """

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's P(state = 1) and P(state = 1 | parent state) using sum-product belief propagation.

        Messages are log ratios. The upward pass sums out each node's state for both parent states.
        The downward pass weights the two conditionals by the parent's final marginal.
        """
        forest = graph.forest
        pairwise = self.couplings[graph.kinds]
        evidence = graph.features @ self.weights
        for nodes in reversed(forest.levels):
            messages = np.logaddexp(
                pairwise[nodes, :, 0], pairwise[nodes, :, 1] + evidence[nodes, None]
            )
            np.add.at(evidence, forest.parents[nodes], messages[:, 1] - messages[:, 0])
        probs = np.ones(len(evidence))
        conditionals = _logistic(
            pairwise[:, :, 1] - pairwise[:, :, 0] + evidence[:, None]
        )
        for nodes in forest.levels:
            parent_prob = probs[forest.parents[nodes]]
            probs[nodes] = (1 - parent_prob) * conditionals[
                nodes, 0
            ] + parent_prob * conditionals[nodes, 1]
        return probs, conditionals

    def gradient(self, graph: Graph, states: np.ndarray) -> "TreeModel":
        """Return the log-likelihood gradient for ``states``: observed minus expected counts for each potential."""
        probs, conditionals = self.marginals(graph)
        has_parent = ~graph.forest.is_root
        parents = graph.forest.parents
        coupling_grad = np.zeros_like(self.couplings)
        for parent_state, parent_prob in enumerate(
            (1 - probs[parents], probs[parents])
        ):
            for state, prob in enumerate(
                (1 - conditionals[:, parent_state], conditionals[:, parent_state])
            ):
                residuals = (
                    (states[parents] == parent_state) & (states == state)
                ) - parent_prob * prob
                coupling_grad[:, parent_state, state] = np.bincount(
                    graph.kinds[has_parent], residuals[has_parent], len(coupling_grad)
                )
        return TreeModel((states - probs) @ graph.features, coupling_grad)

    @classmethod
    def fit(
        cls,
        graph: Graph,
        states: np.ndarray,
        n_kinds: int,
        *,
        steps: int = 150,
        ridge: float = 0.3
    ) -> "TreeModel":
        """Maximise the ridge-penalised log-likelihood with Rprop: step sizes grow while the gradient keeps its sign."""
        n_features = graph.features.shape[1]

        def unpack(params: np.ndarray) -> TreeModel:
            return cls(params[:n_features], params[n_features:].reshape(n_kinds, 2, 2))

        params = np.zeros(n_features + 4 * n_kinds)
        step_sizes = np.full(len(params), 0.1)
        signs = np.zeros(len(params))
        for _ in range(steps):
            grad = (
                np.concatenate(
                    [part.ravel() for part in unpack(params).gradient(graph, states)]
                )
                - ridge * params
            )
            sign_agreement = np.sign(grad) * signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
                1.0,
            )
            signs = np.where(sign_agreement < 0, 0.0, np.sign(grad))
            params += step_sizes * signs
        return unpack(params)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
