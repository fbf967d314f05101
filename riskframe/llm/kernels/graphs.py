"""Connected components within a single partition of a graph."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Takes a node and an array of candidate nodes, and returns a mask of the adjacent candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def roots_by_first_node(n_nodes: int, linked: LinkPredicate) -> np.ndarray:
    """Assign root 0 to the neighbors of node 0; every other node is its own root."""
    roots = np.arange(n_nodes)
    roots[1:][linked(0, roots[1:])] = 0
    return roots


def roots_by_search(n_nodes: int, linked: LinkPredicate) -> np.ndarray:
    """Return the smallest node in each node's component, skipping already connected pairs."""
    roots = np.arange(n_nodes)
    unvisited = np.arange(n_nodes)
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = linked(frontier.pop(), unvisited)
            roots[unvisited[is_neighbor]] = root
            frontier.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
    return roots


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that turn each connected component into a star rooted at its smallest node."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
