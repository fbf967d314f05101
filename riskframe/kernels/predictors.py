"""Boosted-tree and logistic models. Both map a (row, feature) matrix to log-odds of default."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = -1
# Up to this depth, evaluating every split on whole columns is faster than per-row traversal.
SELECTED_LEVELS = 6


class Tree(NamedTuple):
    """A binary tree stored as parallel node arrays, with the root at index 0.

    A row goes left if its value is below the threshold. ``feature`` is ``LEAF`` for leaf nodes,
    ``cover`` is the training weight that reached a node and ``gain`` is a split's loss reduction.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each input row, given a (feature, row) matrix."""
        frontier = []
        indices = self._select(columns, 0, SELECTED_LEVELS, frontier)
        nodes = np.take(frontier, indices)
        return (
            nodes
            if (self.feature[frontier] == LEAF).all()
            else self._descend(columns, nodes)
        )

    def _select(
        self, columns: np.ndarray, node: int, depth: int, frontier: list[int]
    ) -> np.ndarray:
        """Return each row's index into ``frontier`` after descending at most ``depth`` levels.

        The nodes where traversal stops are appended to ``frontier``.
        """
        feature = self.feature.item(node)
        if feature == LEAF or not depth:
            frontier.append(node)
            return np.uint8(len(frontier) - 1)
        left = self._select(columns, self.left.item(node), depth - 1, frontier)
        right = self._select(columns, self.right.item(node), depth - 1, frontier)
        selected = (columns[feature] < self.threshold[node]).view(np.uint8)
        selected *= left ^ right
        selected ^= right
        return selected

    def _descend(self, columns: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        # Both child pointers of a leaf refer to the leaf itself, so finished rows stay in place.
        is_split = self.feature != LEAF
        rows = np.arange(columns.shape[1])
        children = np.where(
            is_split, [self.right, self.left], np.arange(len(is_split))
        ).T.ravel()
        offsets = self.feature.astype(np.intp) * len(rows)
        while is_split.take(nodes).any():
            goes_left = columns.take(offsets.take(nodes) + rows) < self.threshold.take(
                nodes
            )
            nodes = children.take(2 * nodes + goes_left)
        return nodes


class Forest(NamedTuple):
    """An ensemble of boosted trees."""

    trees: list[Tree]

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        columns = np.ascontiguousarray(inputs.T)
        margins = np.zeros(len(inputs))
        for tree in self.trees:
            margins += tree.value.take(tree.leaves(columns))
        return margins


class Linear(NamedTuple):
    """A logistic regression model with an intercept and weights keyed by feature index."""

    intercept: float
    weights: dict[int, float]

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the intercept plus the weighted sum of each row's inputs."""
        return self.intercept + inputs[:, list(self.weights)] @ list(
            self.weights.values()
        )


def probabilities(model: Forest | Linear, inputs: np.ndarray) -> np.ndarray:
    """Return each row's probability of default."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-model.margins(inputs)))
