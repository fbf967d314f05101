import numpy as np
import pandas as pd
import pytest

from riskframe.operators import splits
from riskframe.plans import quality_sql, sampling
from tests.support import assert_same_table, run_sql, collect_sorted_tuples


def make_labelled_df(spark, n_repaid, n_defaulted):
    ids_df = spark.range(n_repaid + n_defaulted)
    return ids_df.selectExpr(
        "id * 7 - 50 AS sk_id_curr", f"int(id >= {n_repaid}) AS target"
    )


@pytest.mark.parametrize(
    ("sizes", "held_out"), [((30_002, 13), [6000, 3]), ((2, 0), [0, 0])]
)
def test_stratified_split_holds_out_exact_count_per_class(spark, sizes, held_out):
    rows = splits.stratified_split(make_labelled_df(spark, *sizes)).toPandas()
    assert len(rows) == sum(sizes)
    assert (
        np.bincount(rows.target[rows.split == "test"], minlength=2).tolist() == held_out
    )


@pytest.mark.parametrize("sizes", [(100, 10), (101, 11), (1, 1), (5, 0)])
def test_folds_are_balanced_per_class_and_overall(spark, sizes):
    counts = np.zeros((2, 3), int)
    for _, target, fold in splits.stratified_folds(
        make_labelled_df(spark, *sizes)
    ).collect():
        counts[target, fold] += 1
    assert tuple(counts.sum(axis=1)) == sizes
    assert np.ptp(counts, axis=1).max() <= 1
    assert np.ptp(counts.sum(axis=0)) <= 1


@pytest.mark.parametrize(
    "assign", [splits.stratified_split, splits.stratified_folds, splits.sample_rows]
)
def test_sampling_depends_on_seed_not_partitioning(spark, assign):
    df = make_labelled_df(spark, 1500, 100)
    baseline = collect_sorted_tuples(assign(df))
    assert baseline == collect_sorted_tuples(assign(df.repartition(3, "target")))
    assert baseline != collect_sorted_tuples(assign(df, seed=1))


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before, after = (
        collect_sorted_tuples(splits.stable_split(make_labelled_df(spark, 500, n)))
        for n in (20, 900)
    )
    assert set(before) <= set(after)


@pytest.mark.parametrize("n", [0, 60, 300])
def test_sampling_small_table_returns_all_rows(spark, n):
    sample = splits.sample_rows(make_labelled_df(spark, n, 0)).toPandas()
    assert (len(sample), sample.in_background.sum()) == (n, min(n, 100))


@pytest.mark.parametrize(
    "query",
    [
        sampling.stratified_split,
        sampling.stable_holdout_split,
        sampling.stratified_folds,
    ],
)
def test_each_labelled_application_is_assigned_once_at_random(spark, data, query):
    expected = run_sql(quality_sql.LABELLED_APPLICATIONS, data).select(
        ["sk_id_curr", "target"]
    )
    assignments = query(spark, data).toArrow()
    assert_same_table(assignments.select([0, 1]), expected)

    rows = assignments.to_pandas()
    is_held_out, expected_fraction = (
        (rows.fold == 0, 1 / 3) if "fold" in rows else (rows.split == "test", 0.2)
    )
    for group_key in (rows.target, pd.qcut(rows.sk_id_curr, 2, labels=False)):
        for _, group in is_held_out.groupby(group_key):
            assert (
                abs(group.sum() - expected_fraction * len(group))
                <= 2 * len(group) ** 0.5 + 1
            )


def test_sampled_applications_are_unchanged_and_representative(spark, data):
    population = (
        run_sql(quality_sql.DISTINCT_APPLICATIONS, data)
        .to_pandas()
        .set_index("sk_id_curr")
    )
    sample = (
        sampling.sample_applications(spark, data)
        .toArrow()
        .to_pandas()
        .set_index("sk_id_curr")
    )
    assert (sample.index.nunique(), sample.pop("in_background").sum()) == (1000, 100)
    pd.testing.assert_frame_equal(
        sample, population.loc[sample.index], check_dtype=False
    )
    assert np.mean(sample.index <= np.median(population.index)) == pytest.approx(
        0.5, abs=0.08
    )
