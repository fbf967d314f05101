"""Compute Shapley values for a batch of rows (see ``models.shapley``)."""

from __future__ import annotations

import numpy as np

from riskframe.kernels.predictors import LEAF, Forest, Linear, Tree, probabilities


def mean_margin(forest: Forest) -> float:
    """Return the expected margin: the sum of each tree's cover-weighted mean leaf value."""
    leaf_masks = ((tree, tree.feature == LEAF) for tree in forest.trees)
    return float(
        sum(
            tree.value[mask] @ tree.cover[mask] / tree.cover[0]
            for tree, mask in leaf_masks
        )
    )


def tree_contributions(forest: Forest, inputs: np.ndarray) -> np.ndarray:
    """Return exact path-dependent Shapley values (Lundberg et al., 2018) in the input's shape."""
    columns = np.ascontiguousarray(inputs.T)
    contributions = np.zeros_like(columns)
    for tree in forest.trees:
        _add_tree_contributions(tree, columns, contributions)
    return contributions.T


def sampled_contributions(
    model: Forest | Linear,
    row: np.ndarray,
    background: np.ndarray,
    n_coalitions: int,
    seed: int,
) -> np.ndarray:
    """Estimate Shapley values for one row's probability from about ``n_coalitions`` coalitions.

    Uses antithetic permutation sampling: features switch from the background's values to the row's
    in random permutations, each also evaluated in reverse. This is exact for pairwise interactions,
    and each permutation's contributions sum to the row's probability minus the background mean.
    """
    contributions = np.zeros(len(row))
    varying = np.flatnonzero((background != row).any(axis=0))
    if not len(varying):
        return contributions
    steps = np.arange(len(varying))
    n_permutations = max(1, round(n_coalitions / (2 * len(varying))))
    ranks = np.random.default_rng(seed).permuted(
        np.tile(steps, (n_permutations, 1)), axis=1
    )
    ranks = np.vstack([ranks, steps[-1] - ranks])

    # Coalition mask by (feature, permutation, step): true once the feature takes the row's value.
    mask = np.zeros((len(row), len(ranks), len(steps) + 1, 1), bool)
    mask[varying] = ranks.T[:, :, None, None] < np.arange(len(steps) + 1)[:, None]
    samples = np.where(
        mask, row[:, None, None, None], background.T.copy()[:, None, None, :]
    )
    probs = probabilities(model, samples.reshape(len(row), -1).T).reshape(
        samples.shape[1:]
    )
    marginals = np.diff(probs.mean(axis=2), axis=1)
    contributions[varying] = np.take_along_axis(marginals, ranks, axis=1).mean(axis=0)
    return contributions


def _add_tree_contributions(
    tree: Tree, columns: np.ndarray, contributions: np.ndarray
) -> None:
    """Accumulate a tree's Shapley values in one traversal (Yu et al., "Linear TreeShap", 2022).

    If each feature is known with probability ``t``, its Shapley value is the integral over ``t`` of
    its marginal contribution to the expected leaf value. The integrand is a polynomial, so
    Gauss-Legendre quadrature is exact with a few points. For a feature's splits on the path to a
    node, a row is in one of three states: diverged earlier, diverges here, or still on the path.
    """
    points, weights = np.polynomial.legendre.leggauss(
        max(1, (_max_path_features(tree) + 1) // 2)
    )
    t, weights = (points[:, None] + 1) / 2, weights[:, None] / 2
    was_on_path = np.array([0, 1, 1])
    is_on_path = np.array([0, 0, 1])
    all_rows = np.ones(columns.shape[1], np.uint8)

    def traverse(node: int, path_weight: np.ndarray, path: dict) -> np.ndarray:
        feature = tree.feature[node]
        if feature == LEAF:
            return path_weight * tree.value[node]
        cover_ratio, path_mask = path.get(feature, (1.0, all_rows))
        factor = cover_ratio * (1 - t) + was_on_path * t
        goes_left = columns[feature] < tree.threshold[node]
        total = 0.0
        for child, branch_mask in (
            (tree.left[node], goes_left),
            (tree.right[node], ~goes_left),
        ):
            child_ratio = cover_ratio * tree.cover[child] / tree.cover[node]
            child_mask = path_mask & branch_mask.view(np.uint8)
            child_factor = child_ratio * (1 - t) + is_on_path * t
            coefs = weights * (
                (is_on_path - child_ratio) / child_factor
                - (was_on_path - cover_ratio) / factor
            )
            state = (path_mask + child_mask).astype(np.intp)
            child_weight = path_weight * (child_factor / factor).take(
                state, axis=1, mode="clip"
            )
            expected = traverse(
                child, child_weight, {**path, feature: (child_ratio, child_mask)}
            )
            row_coefs = coefs.take(state, axis=1, mode="clip")
            contributions[feature] += np.einsum("pr,pr->r", expected, row_coefs)
            total += expected
        return total

    traverse(0, np.ones_like(t), {})


def _max_path_features(tree: Tree, node: int = 0, seen: frozenset = frozenset()) -> int:
    """Return the maximum number of distinct features on any root-to-leaf path."""
    if tree.feature[node] == LEAF:
        return len(seen)
    seen |= {tree.feature[node]}
    return max(
        _max_path_features(tree, child, seen)
        for child in (tree.left[node], tree.right[node])
    )
