import numpy as np
import pytest

from riskframe.operators import resampling
from riskframe.plans import sampling
from riskframe.sources.schemas import NUMERIC_COLUMNS
from tests.support import collect_sorted_tuples

COLUMNS = list(NUMERIC_COLUMNS)


@pytest.fixture(params=["data", "learnable_data"], ids=["shared", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def make_labelled_df(spark, n_repaid, n_defaulted):
    ids_df = spark.range(n_repaid + n_defaulted)
    return ids_df.selectExpr(
        "id AS sk_id_curr", f"int(id >= {n_repaid}) AS target", "sqrt(id) AS x"
    )


def sizes(df):
    return tuple(resampling.ClassCounts.of(df).sizes.values())


def assert_between_near_neighbors(rows):
    minority_rows = rows[~rows.synthetic & (rows.target == 1)].set_index("sk_id_curr")[
        COLUMNS
    ]
    synthetic_rows = rows[rows.synthetic]
    x = minority_rows.loc[synthetic_rows.sk_id_curr].values
    y = minority_rows.loc[synthetic_rows.neighbor_id.astype(int)].values
    np.testing.assert_array_equal(
        synthetic_rows[COLUMNS], x + synthetic_rows.gap.values[:, None] * (y - x)
    )
    kth_distances = np.sort(np.linalg.norm(x[:, None] - minority_rows.values, axis=2))[
        :, 5
    ]
    assert (np.linalg.norm(x - y, axis=1) <= kth_distances * (1 + 1e-12)).all()
    assert (synthetic_rows.sk_id_curr != synthetic_rows.neighbor_id).all()
    assert synthetic_rows.gap.between(0, 1, "left").all()
    assert synthetic_rows.gap.mean() == pytest.approx(
        0.5, abs=1 / len(synthetic_rows) ** 0.5
    )


def test_approximate_oversampling_uses_approximate_neighbors(spark, data):
    rows = sampling.smote_oversample_approx(spark, data).toPandas()
    pairs_df = sampling.minority_neighbors_approx(spark, data).select(
        "sk_id_curr", "neighbor_id"
    )
    synthetic_rows = rows[rows.synthetic]
    assert (rows.target == 0).sum() == (rows.target == 1).sum()
    assert set(zip(synthetic_rows.sk_id_curr, synthetic_rows.neighbor_id)) <= set(
        collect_sorted_tuples(pairs_df)
    )


def test_synthetic_rows_do_not_depend_on_partitioning(spark):
    df = make_labelled_df(spark, 3, 40)
    balanced_rows = collect_sorted_tuples(resampling.oversample(df, ["x"]))
    assert [row[1] for row in balanced_rows].count(0) == 40
    assert balanced_rows == collect_sorted_tuples(
        resampling.oversample(df.repartition(5, "x"), ["x"])
    )


@pytest.mark.parametrize("given", [(9, 1), (9, 0), (4, 4), (0, 0)])
def test_oversample_adds_no_rows_when_balanced_or_without_neighbors(spark, given):
    assert sizes(resampling.oversample(make_labelled_df(spark, *given), ["x"])) == given


@pytest.mark.parametrize(
    ("given", "kept"), [((7, 90), (7, 8)), ((10, 9), (10, 9)), ((9, 0), (0, 0))]
)
def test_undersampled_class_sizes(spark, given, kept):
    assert sizes(resampling.undersample(make_labelled_df(spark, *given))) == kept


def test_single_class_has_weight_one(spark):
    assert collect_sorted_tuples(
        resampling.class_weights(make_labelled_df(spark, 0, 4))
    ) == [(1, 4, 1.0, 1.0)]
