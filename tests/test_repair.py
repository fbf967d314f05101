import numpy as np
import pandas as pd
import pytest

from riskframe.operators import repair
from tests.support import INF, NAN, assert_rank_error, make_df, collect_sorted_tuples


def make_column_df(spark, values):
    return make_df(spark, zip(values), x="double")


def plan_and_apply_repairs(df, rank_error=0.0):
    return repair.apply_repairs(df, repair.plan_repairs(df, df.columns, rank_error))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([5] * 8 + [100], [5] * 9),
        ([1, 2, 3, 4, 5, 6, 7, INF], [1, 2, 3, 4, 5, 6, 7, 11.5]),
        ([1, 2, 6, INF, INF, None], [1, 2, 6, 4, 4, 6]),
        ([INF, INF, None], [None] * 3),
        ([1, 3, None, None, None], [2] * 5),
    ],
    ids=[
        "equal quartiles",
        "clipped infinity",
        "infinite quartile",
        "nothing finite",
        "60% null",
    ],
)
def test_repairs_impute_and_clip_column(spark, values, expected):
    assert [
        row.x for row in plan_and_apply_repairs(make_column_df(spark, values)).collect()
    ] == expected


@pytest.mark.parametrize("rank_error", [0.0, 0.001])
def test_sparse_columns_are_dropped(spark, rank_error):
    df = make_df(
        spark, [(1.0, None), (None, None), (None, None)], a="double", b="double"
    )
    assert plan_and_apply_repairs(df, rank_error).columns == []


def test_combined_repairs_match_sequential_impute_and_clip(spark):
    rng = np.random.default_rng(1)
    input_pdf = pd.DataFrame(rng.lognormal(0, 2, (41, 24)).round(1)).add_prefix("c")
    for n_missing, name in enumerate(input_pdf):
        input_pdf.loc[rng.permutation(41)[:n_missing], name] = None
    imputed_pdf = input_pdf.fillna(input_pdf.median())
    q1 = imputed_pdf.quantile(0.25)
    q3 = imputed_pdf.quantile(0.75)
    expected = imputed_pdf.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), axis=1)

    rows = input_pdf.astype(object).where(input_pdf.notna(), None).values.tolist()
    actual = plan_and_apply_repairs(
        make_df(spark, rows, **dict.fromkeys(input_pdf, "double"))
    ).toPandas()
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_approximate_quartiles_are_within_rank_error_after_imputation(spark):
    # With about half of a column null, a quartile falls at the boundary of the imputed values.
    null_fractions = {f"c{n}": 0.49 + n / 500 for n in range(11)} | {
        "few": 0.1,
        "none": 0,
    }
    exprs = [
        f"IF(id < {p} * 20000, NULL, exp(id / 9e3)) AS {name}"
        for name, p in null_fractions.items()
    ]
    df = spark.range(20_000).selectExpr(*exprs)
    input_pdf = df.toPandas()
    for plan in repair.plan_repairs(df, df.columns, rank_error=0.001):
        values = input_pdf[plan.name]
        assert_rank_error(values.dropna(), 0.5, plan.median)
        assert_rank_error(values.fillna(plan.median), 0.25, plan.q1)
        assert_rank_error(values.fillna(plan.median), 0.75, plan.q3)


def test_report_counts_imputed_and_capped_values(spark):
    df = make_column_df(spark, [1, 2, 3, None, 4, 5, 50, INF])
    report_df = repair.repair_report(df, repair.plan_repairs(df, ["x"]))
    assert collect_sorted_tuples(report_df) == [
        ("x", 0.125, False, 4.0, 1, 2.75, 16.25, 2)
    ]


def test_impute_missing(spark):
    rows = [(-1.0, NAN, None), (2.0, INF, ""), (INF, None, "x"), (NAN, None, None)]
    df = make_df(spark, rows, a="double", b="double", s="string")
    assert list(map(tuple, repair.impute_missing(df, ["a", "b"]).collect())) == [
        (-1.0, None, "Unknown"),
        (2.0, None, ""),
        (0.5, None, "x"),
        (0.5, None, "Unknown"),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([-INF, 1, 2, 3, 100, NAN, None], [-2, 1, 2, 3, 6, None, None]),
        ([-INF, INF], [-INF, INF]),
        ([None], [None]),
    ],
)
def test_cap_outliers(spark, values, expected):
    capped_df = repair.cap_outliers(make_column_df(spark, values), ["x"])
    assert [row.x for row in capped_df.collect()] == expected


def test_drop_sparse_columns_supports_any_data_type(spark):
    df = make_df(spark, [(None, 1.0), (None, NAN), ("x", 2.0)], s="string", x="double")
    assert repair.drop_sparse_columns(df).columns == ["x"]
