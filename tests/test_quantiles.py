import numpy as np
import pytest

from riskframe.operators.quantiles import QUARTILES, column_quantiles
from riskframe.operators.ranks import RankedValues, ValueCounts, unpivot_to_series
from riskframe.operators.running import add_row_numbers, add_running_totals
from riskframe.plans import quality, quality_sql
from tests.support import INF, assert_rank_error, make_df, make_df_from_columns, run_sql


def test_quartiles_are_interpolated(spark):
    rows = [(1.0, None, 7.0), (2.0, None, None), (4.0, None, None), (10.0, None, None)]
    df = make_df(spark, rows, a="double", b="double", c="double")
    assert column_quantiles(df, "abc", QUARTILES) == [
        [1.75, 3, 5.5],
        [None] * 3,
        [7] * 3,
    ]


@pytest.mark.parametrize("tolerance", [0, 30])
def test_rank_lookup_is_within_tolerance_across_distributions(spark, tolerance):
    rng, n = np.random.default_rng(0), 30_000
    columns = {
        "normal": rng.normal(size=n),
        "crowded": 1 + rng.integers(0, 20_000, n) * np.finfo(float).eps,
        "one_hot_value": np.where(rng.random(n) < 0.4, 3.0, rng.normal(3, 1e-9, n)),
        "all_magnitudes": rng.choice([-1, 1], n) * 10 ** rng.uniform(-320, 308, n),
        "infinite": rng.choice([-INF, -0.0, 0.0, 5e-324, 1.7e308, INF], n),
    }
    ranks = [0, 1, n - 1, *rng.integers(0, n, 5).tolist()]
    ranked = RankedValues(
        unpivot_to_series(make_df_from_columns(spark, **columns), columns),
        tolerance / n,
    )
    actual = ranked.at(dict.fromkeys(range(len(columns)), ranks))
    for series, values in enumerate(columns.values()):
        for rank in ranks:
            allowed_values = np.sort(values)[
                max(0, rank - tolerance) : rank + tolerance + 1
            ]
            assert actual[series][rank] in allowed_values


def test_rank_lookup_preserves_bigint_precision(spark):
    ranked = RankedValues(
        spark.range(20_000).selectExpr("0 AS series", f"{2**62} + id AS value")
    )
    assert ranked.at({0: [12_345]}) == {0: {12_345: 2**62 + 12_345}}


def test_counts_missing_and_present_values_per_series(spark):
    df = make_df(spark, zip([None, -INF, INF, INF, 1.0]), x="double")
    ranked = RankedValues(unpivot_to_series(df, ["x"]))
    assert ranked.counts(0) == ValueCounts(missing=1, present=4)
    assert ranked.counts(1) == ValueCounts()


def test_approximate_amount_quartiles_are_within_rank_error(spark, data):
    amounts = run_sql(quality_sql.VALID_AMOUNTS, data).to_pandas().dropna()
    amounts_by_column = amounts.groupby(["table_name", "column_name"]).amount
    estimates = quality.amount_quartiles_approx(spark, data).collect()
    assert len(estimates) == 12
    for table_name, column_name, n, *quartiles in estimates:
        values = amounts_by_column.get_group((table_name, column_name))
        assert n == len(values)
        for p, estimate in zip(QUARTILES, quartiles):
            assert_rank_error(values, p, estimate)


@pytest.mark.usefixtures("uncoalesced")
def test_running_totals_span_range_partitions(spark):
    df = spark.range(5000).selectExpr(
        "IF(id % 10 = 0, 'few', 'many') AS g", "id", "id % 7 AS n"
    )
    totals = add_running_totals(df, "g", "-id", ["n"]).toPandas()
    totals = totals.sort_values("id", ascending=False)
    assert totals.n_so_far.tolist() == totals.groupby("g").n.cumsum().tolist()
    assert totals.n_total.tolist() == totals.groupby("g").n.transform("sum").tolist()

    numbered = add_row_numbers(df, "g", "id", "place").toPandas().sort_values("id")
    assert numbered.place.tolist() == numbered.groupby("g").cumcount().tolist()
