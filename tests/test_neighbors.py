import tracemalloc

import numpy as np
import pytest

from riskframe.kernels.batches import to_lists
from riskframe.kernels.proximity import KDTree, NeighborIndex
from riskframe.operators import neighbors
from riskframe.plans import sampling, sampling_sql
from tests.support import make_df_from_columns, run_sql, collect_sorted_tuples

RNG = np.random.default_rng(0)
POINT_DISTRIBUTIONS = {
    "skewed with outliers": RNG.lognormal(10, 2, (3000, 4)) * [1, 1, 1e-4, -1],
    "ties on a lattice": RNG.integers(0, 9, (2500, 3)),
    "a third are copies": np.vstack([np.zeros((700, 3)), RNG.normal(size=(1400, 3))]),
    "far from the origin": 1e12 + RNG.integers(0, 50, (600, 2)),
    "overflowing distances": np.array(
        [[1e200], [-1e200], [1], [2], [3], [5], [8], [13]]
    ),
    "fewer rows than neighbours": np.array([[0.0], [-0.0], [4.0]]),
    "one row": np.ones((1, 2)),
    "no rows": np.ones((0, 2)),
}


def search(spark, points, **options):
    ids = np.random.default_rng(1).permutation(len(points)) * 2**40 - 2**45
    columns = {f"x{axis}": values.astype(float) for axis, values in enumerate(points.T)}
    df = make_df_from_columns(spark, sk_id_curr=ids, **columns)
    neighbors_df = neighbors.nearest_neighbors(df, list(columns), **options)
    return collect_sorted_tuples(neighbors_df), brute_force_neighbors(ids, points)


def brute_force_neighbors(ids, points):
    pairs = []
    for query_id, point in zip(ids, points.astype(float)):
        with np.errstate(over="ignore"):
            distances = np.sqrt(sum(np.square(points - point).T))
        nearest = [
            idx for idx in np.lexsort([ids, distances])[:6] if ids[idx] != query_id
        ][:5]
        pairs += [
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, 1)
        ]
    return sorted(pairs)


def compute_recall(actual, expected):
    assert [pair[:2] for pair in actual] == [pair[:2] for pair in expected]
    kth_distances = {query_id: distance for query_id, _, _, distance in expected}
    return np.mean(
        [
            distance <= kth_distances[query_id] * (1 + 1e-12)
            for query_id, _, _, distance in actual
        ]
    )


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_exact_search_matches_brute_force(spark, shape):
    actual, expected = search(spark, POINT_DISTRIBUTIONS[shape])
    assert actual == expected


@pytest.mark.parametrize("width", [3, 24])
def test_approximate_search_meets_target_recall(spark, width):
    points = np.random.default_rng(width).normal(size=(3000, width))
    assert compute_recall(*search(spark, points, recall=0.9)) >= 0.9


def test_zero_target_recall_still_returns_k_neighbors_per_row(spark):
    rng = np.random.default_rng(5)
    sparse_points = (rng.random((4000, 40)) < 0.06) * 2.0 ** rng.integers(
        0, 3, (4000, 40)
    )
    actual, expected = search(spark, sparse_points, recall=0)
    assert [pair[:2] for pair in actual] == [pair[:2] for pair in expected]


def test_approximate_minority_neighbors(spark, data):
    expected = run_sql(sampling_sql.MINORITY_NEIGHBORS, data).to_pylist()
    actual = collect_sorted_tuples(sampling.minority_neighbors_approx(spark, data))
    assert (
        compute_recall(actual, sorted(tuple(pair.values()) for pair in expected)) >= 0.9
    )


def test_large_query_batch_does_not_materialize_full_distance_matrix():
    points, queries = np.split(np.random.default_rng(7).normal(size=(30_256, 4)), [256])
    index = NeighborIndex(np.arange(256), points)
    query_ids = np.arange(256, 30_256)
    ones = np.ones(30_000)
    tracemalloc.start()
    neighbor_ids, _ = index.nearest(query_ids, queries, np.inf * ones, ones, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert neighbor_ids[:, 0].tolist() == [
        np.square(points - q).sum(axis=1).argmin() for q in queries
    ]
    assert peak_bytes < 30_000 * 256 * 8 / 2


def test_kd_tree_radius_query_prunes_most_cells():
    points = np.random.default_rng(2).random((20_000, 3))
    tree = KDTree(points, capacity=200)
    n_visits = sum(
        len(rows) for _, rows in tree.within(points, np.full(len(points), 0.04))
    )
    assert tree.count >= 100
    assert n_visits < 3 * len(points)


def test_cell_index_prunes_most_cells_with_27_correlated_features(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_POINTS", 400)
    rng = np.random.default_rng(6)
    latent_factors = rng.normal(size=(12_000, 4))
    loadings = rng.normal(size=(4, 27))
    vectors = to_lists(latent_factors @ loadings + 0.1 * rng.normal(size=(12_000, 27)))
    points_df = make_df_from_columns(spark, id=np.arange(12_000), vector=vectors)
    index = neighbors.CellIndex(points_df, width=27, k=5, exact=True)
    visits_df = index.visits(index.residents.selectExpr("*", "1D AS reach"))
    n_visits, n_cells = visits_df.selectExpr("count(*)", "count(DISTINCT cell)").first()
    assert n_cells >= 30
    assert n_visits / 12_000 < n_cells / 4
