from riskframe.operators import cleaning, features, profiling
from riskframe.operators.counters import Counters
from riskframe.operators.summaries import (
    Aggregation,
    merge_partial_aggregates,
    compute_partial_aggregates,
    aggregate_by_key,
)
from tests.support import INF, NAN, make_df, collect_sorted_tuples

DIRTY_ROWS = [
    (None, None, None),
    (None, NAN, None),
    (1, None, -5),
    (1, NAN, -5),
    (-2, -1.0, 3),
    (-2, -INF, 3),
    (3, INF, 0),
    (3, 0.0, 0),
    (3, -0.0, 0),
]
AGGREGATIONS = {
    name: Aggregation(name, "x") for name in ("mean", "max", "sum", "count")
}


def make_dirty_df(spark):
    return make_df(spark, DIRTY_ROWS, paid="int", amount="double", days_late="int")


def test_deduplicates_before_nulling_invalid_numbers(spark):
    assert collect_sorted_tuples(cleaning.clean_table(make_dirty_df(spark))) == [
        (-2, None, 3),
        (-2, None, 3),
        (1, None, None),
        (3, 0.0, 0),
        (3, None, 0),
    ]


def test_signed_columns_keep_negative_numbers(spark):
    df = make_dirty_df(spark)
    assert (1, None, -5) in collect_sorted_tuples(
        cleaning.clean_table(df, cleaning.get_day_columns(df))
    )


def test_audited_cleaning_reports_change_counts(spark):
    audit = cleaning.AuditedCleaning(make_dirty_df(spark))
    assert collect_sorted_tuples(audit.cleaned) == collect_sorted_tuples(
        cleaning.clean_table(make_dirty_df(spark))
    )
    assert audit.figures() == {
        "rows_in": 9,
        "blank_rows": 2,
        "repeats_removed": 2,
        "rows_out": 5,
        "negatives_nulled": {"amount": 1, "days_late": 1},
    }


def test_profiles_row_counts_and_invalid_values(spark):
    assert collect_sorted_tuples(
        profiling.profile_row_counts(make_dirty_df(spark))
    ) == [(3, 9, 2, 2, 5)]
    assert collect_sorted_tuples(
        profiling.profile_invalid_values(make_dirty_df(spark))
    ) == [
        ("amount", 1, 2, 1, False, 3),
        ("days_late", 0, 0, 1, False, 1),
        ("paid", 0, 0, 2, True, 0),
    ]


def test_column_is_sparse_only_above_sixty_percent_missing(spark):
    df = spark.range(1000).selectExpr(
        "IF(id < 600, NULL, 'XNA') AS a", "IF(id < 601, double('nan'), 1) AS b"
    )
    assert collect_sorted_tuples(profiling.profile_missing_values(df)) == [
        ("a", 1000, 600, 0.6, False),
        ("b", 1000, 601, 0.601, True),
    ]


def test_aggregations_ignore_null_values_and_null_keys(spark):
    rows = [
        (1, None),
        (1, None),
        (None, 5.0),
        (2, 1.0),
        (2, 3.0),
        (2, None),
        (3, INF),
        (3, 1.0),
    ]
    expected = [(1, None, None, 0.0, 0), (2, 2.0, 3.0, 4.0, 2), (3, INF, INF, INF, 2)]
    assert (
        collect_sorted_tuples(
            aggregate_by_key(
                make_df(spark, rows, k="int", x="double"), "k", AGGREGATIONS
            )
        )
        == expected
    )

    even_df, odd_df = (
        compute_partial_aggregates(
            make_df(spark, batch, k="int", x="double"), "k", AGGREGATIONS
        )
        for batch in (rows[::2], rows[1::2])
    )
    assert (
        collect_sorted_tuples(
            merge_partial_aggregates(even_df.union(odd_df), "k", AGGREGATIONS)
        )
        == expected
    )


def test_ratio_with_missing_input_columns_is_skipped_and_logged(spark, caplog):
    amounts_df = make_df(spark, [(9.0, 5.0)], amt_credit="double", amt_annuity="double")
    assert features.with_smoothed_ratios(amounts_df).first().asDict() == {
        "amt_credit": 9.0,
        "amt_annuity": 5.0,
        "credit_term": 0.5,
    }
    assert "skipping employed_to_age" in caplog.text


def test_audit_recomputes_counts_when_observed_metrics_are_missing(spark, monkeypatch):
    monkeypatch.setattr(Counters, "_observed", lambda _: [])
    audit = cleaning.AuditedCleaning(
        make_df(spark, [(-1,), (-1,), (None,)], amount="int")
    )
    assert audit.figures() == {
        "rows_in": 3,
        "blank_rows": 1,
        "repeats_removed": 1,
        "rows_out": 1,
        "negatives_nulled": {"amount": 1},
    }
