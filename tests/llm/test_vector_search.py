import numpy as np
import pandas as pd
import pytest

from riskframe.llm import queries
from riskframe.llm.kernels.one_bit_codes import Quantizer
from riskframe.llm.vector_search import build_index, search
from tests.llm.corpus import with_conflicting_columns
from tests.support import INF, NAN, make_df, collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, vec_id="bigint", embedding="array<float>")
    )


def compute_recall(result_pdf, vectors, k):
    """Return recall@k, asserting that scores are exact and sorted. IDs index into ``vectors``."""
    n_correct = 0
    for query_id, neighbors in result_pdf.sort_values("rank").groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -INF
        assert (
            neighbors["rank"].tolist() == list(range(1, k + 1))
            and neighbors.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(neighbors.score, scores[neighbors.vec_id], 1e-12)
        n_correct += np.isin(neighbors.vec_id, np.argsort(-scores)[:k]).sum()
    return n_correct / len(result_pdf)


def test_estimates_are_unbiased_and_mostly_within_error_bounds():
    vectors = np.random.default_rng(0).normal(1, 1, (3000, 40))
    quantizer = Quantizer.around(vectors.mean(axis=0), 256, seed=1)
    codes = quantizer.encode(vectors)
    assert codes.bits.shape == (3000, 32)
    estimates, error_bounds = map(
        np.array, zip(*quantizer.estimates(codes, vectors[:50], 2.5))
    )
    exact = vectors[:50] @ vectors.T
    assert abs(((estimates - exact) / error_bounds).mean()) < 0.02
    assert (abs(estimates - exact) <= error_bounds).mean() > 0.98
    assert (estimates + error_bounds >= np.sort(exact)[:, [-10]]).mean() < 0.1


def test_recall_across_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(0.3, 1, (1500, 48)) * rng.lognormal(0, 0.3, (1500, 1))
    ).astype("f4")
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist())).repartition(
        3
    )
    queries_df = embeddings_df.where("vec_id % 3 = 0")
    result_pdf = search(
        build_index(embeddings_df), queries_df, k=10, block_components=64 * 300
    ).toPandas()
    assert (
        len(result_pdf) == 500 * 10 and compute_recall(result_pdf, vectors, 10) >= 0.98
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [1]),
        (4, [-2, 3e38]),
        (5, [0, 0, 1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, NAN], [-INF, 1]]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 6), (None, [1, 1])]
    )
    actual = collect_sorted_tuples(
        search(
            build_index(embeddings_df),
            embeddings_df.where("vec_id IN (2, 6, 8, 9, 10)"),
        )
    )
    assert actual == [(2, 1, 1, 1), (2, 2, 3, 1), (2, 3, 5, 0), (2, 4, 4, -2)]


@pytest.mark.parametrize("n_rows", [0, 1, 60])
def test_ties_break_by_smallest_id(spark, n_rows):
    embeddings_df = make_embeddings_df(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(n_rows)]
    )
    actual = collect_sorted_tuples(
        search(build_index(embeddings_df), embeddings_df.where("vec_id = 0"), k=3)
    )
    assert [row[2] for row in actual] == list(range(n_rows))[1:4]


def test_recall_on_shared_dataset(spark, data):
    embeddings_pdf = pd.read_parquet(f"{data}/embeddings.parquet").sort_values("vec_id")
    result_pdf = queries.nearest_embeddings(spark, data).toPandas()
    assert set(result_pdf.query_id) == set(
        embeddings_pdf.vec_id[embeddings_pdf.vec_id % 20 == 0]
    )
    assert compute_recall(result_pdf, np.stack(embeddings_pdf.embedding), 20) >= 0.98
