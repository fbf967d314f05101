import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from riskframe.kernels.batches import coalesce_batches, to_lists
from riskframe.kernels.predictors import LEAF, Tree, probabilities

COLUMNS = ["x0", "x1", "x2", "x3", "noise", "constant"]
N_TRAINING_ROWS = 6000


@pytest.fixture(scope="module")
def problem():
    """Generate features and labels with interaction and quadratic terms no linear model can fit."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(N_TRAINING_ROWS + 3000, len(COLUMNS)))
    x[:, -1] = 7
    margin = -1.5 + 3 * (x[:, 0] > 0) * (x[:, 1] > 0) - x[:, 2] ** 2 + 0.5 * x[:, 3]
    return x, (rng.random(len(x)) < 1 / (1 + np.exp(-margin))).astype(np.int32)


def test_deep_tree_uses_per_row_traversal_only_below_top_levels(monkeypatch):
    rng = np.random.default_rng(8)
    nodes = np.arange(1501)
    start_nodes = []
    original_descend = Tree._descend
    features = np.where(nodes < 750, rng.integers(0, 9, 1501), LEAF)
    tree = Tree(
        features, rng.normal(size=1501), 2 * nodes + 1, 2 * nodes + 2, *[nodes] * 3
    )
    columns = rng.choice([*tree.threshold[:30], np.nan, np.inf, -np.inf], (9, 2000))

    def spy_descend(*args):
        start_nodes.extend(args[-1])
        return original_descend(*args)

    def find_leaf(row, node=0):
        while features[node] != LEAF:
            node = (
                tree.left if row[features[node]] < tree.threshold[node] else tree.right
            )[node]
        return node

    monkeypatch.setattr(Tree, "_descend", spy_descend)
    assert tree.leaves(columns).tolist() == list(map(find_leaf, columns.T))
    assert np.min(start_nodes) >= 63


def test_coalesce_batches_preserves_all_rows():
    batches = [pa.record_batch({"id": ids}) for ids in np.split(np.arange(70), 7)]
    tables = list(coalesce_batches(batches, 25))
    assert list(map(len, tables)) == [30, 30, 10]
    assert pa.concat_tables(tables)["id"].to_pylist() == list(range(70))
