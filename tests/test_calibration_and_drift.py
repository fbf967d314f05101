import numpy as np

from riskframe.models.calibration import Calibration
from riskframe.operators.drift import compute_decile_edges, compute_psi
from tests.support import INF, make_df, make_df_from_columns, collect_sorted_tuples


def make_scored_df(spark, rows):
    return make_df(spark, rows, score="double", outcome="int")


def reference_isotonic_regression(scored_pdf):
    """Compute isotonic fitted values using the min-max formula over all score intervals."""
    groups = (
        scored_pdf.dropna(subset="outcome")
        .groupby("score")
        .outcome.agg(["sum", "count"])
    )
    cum_positives, cum_counts = (np.append(0, groups[name].cumsum()) for name in groups)
    with np.errstate(invalid="ignore"):
        means = (cum_positives[1:] - cum_positives[:-1, None]) / (
            cum_counts[1:] - cum_counts[:-1, None]
        )
    suffix_min = np.fmin.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    fitted = np.triu(suffix_min).max(axis=0)
    return fitted[
        np.maximum(groups.index.searchsorted(scored_pdf.score, "right") - 1, 0)
    ]


def test_unlabeled_rows_use_calibration_step_at_or_below_score(spark, tmp_path):
    train_df = make_scored_df(
        spark, [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (0.05, None)]
    )
    Calibration.fit(train_df).save(spark, str(tmp_path))
    expected = {
        0.0: 0,
        0.1: 0,
        0.19: 0,
        0.2: 0.5,
        0.3: 0.5,
        0.39: 0.5,
        0.4: 1,
        0.9: 1,
        None: None,
    }
    unlabeled_df = make_scored_df(spark, [(score, None) for score in expected])
    calibrated_df = Calibration.load(spark, str(tmp_path)).apply(unlabeled_df)
    assert dict(calibrated_df.drop("outcome").collect()) == expected


def test_calibration_returns_null_when_fitted_without_labels(spark):
    df = make_scored_df(spark, [(0.1, None)])
    assert collect_sorted_tuples(Calibration.fit(df).apply(df)) == [(0.1, None, None)]


def test_calibration_handles_ties_and_pooling_across_partitions(spark, uncoalesced):
    rng = np.random.default_rng(0)
    score = np.append(rng.random(2000).round(3), [0.5] * 1000)
    outcome = (rng.random(3000) < np.abs(np.sin(5 * score)) * score).astype(np.int32)
    df = make_df_from_columns(spark, score=score, outcome=outcome)
    actual = Calibration.fit(df).apply(df).toPandas()
    np.testing.assert_allclose(
        actual.calibrated_probability, reference_isotonic_regression(actual), atol=1e-12
    )


def test_psi_keeps_duplicate_bin_edges_and_is_null_for_empty_population(spark):
    baseline_df = make_df(
        spark, [(x, None) for x in [1, 1, 1, 1 + 1e-7, 5, INF]], x="double", y="double"
    )
    bin_edges = compute_decile_edges(baseline_df, ["x", "y"])
    assert bin_edges == {"x": [1] * 6 + [1 + 1e-7] * 2 + [5], "y": []}
    assert collect_sorted_tuples(compute_psi(baseline_df, "false", bin_edges)) == [
        ("x", -1, 1, 0, None),
        ("x", 0, 4, 0, None),
        ("x", 8, 1, 0, None),
        ("y", -1, 6, 0, None),
    ]
