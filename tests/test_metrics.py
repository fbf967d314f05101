import numpy as np
import pytest

from riskframe.operators import metrics
from riskframe.plans import evaluation, evaluation_sql
from tests.support import (
    INF,
    make_df,
    make_df_from_columns,
    pairwise_auc,
    run_sql,
    collect_sorted_tuples,
)


def make_scored_df(spark, rows):
    return make_df(spark, rows, target="int", risk="double")


@pytest.mark.usefixtures("uncoalesced")
def test_roc_auc_counts_tied_pairs_as_half(spark):
    rng = np.random.default_rng(0)
    target = rng.integers(0, 2, 3000)
    risk = (rng.normal(size=3000) + target).round(1)
    scores = {
        "plain": risk,
        "stretched": np.exp(risk),
        "reversed": -risk,
        "flat": 0 * risk + 1,
    }
    auc_df = metrics.roc_auc(
        make_df_from_columns(spark, target=target, **scores), list(scores)
    )
    expected_auc = pairwise_auc(target, risk)
    assert {row.scorer: row.roc_auc for row in auc_df.collect()} == pytest.approx(
        {
            "plain": expected_auc,
            "stretched": expected_auc,
            "reversed": 1 - expected_auc,
            "flat": 0.5,
        },
        abs=1e-12,
    )


def test_approximate_auc_is_accurate_across_score_distributions(spark):
    rng, n = np.random.default_rng(1), 12_000
    target = (rng.random(n) < 0.1).astype(int)
    signal = rng.normal(size=n) + target
    scores = {
        "squeezed": 0.5 + signal * 1e-12,
        "tied": signal.round(),
        "tiny": np.exp(20 * signal - 200),
    }
    auc_df = metrics.estimate_roc_auc(
        make_df_from_columns(spark, target=target, **scores), list(scores)
    )
    for scorer, n_positive, n_negative, estimate in auc_df.collect():
        assert (n_positive, n_negative) == (target.sum(), n - target.sum())
        assert estimate == pytest.approx(
            pairwise_auc(target, scores[scorer]), abs=0.001
        )


def test_approximate_auc_is_close_to_exact_for_agency_scores(spark, data):
    exact = sorted(
        tuple(row.values()) for row in run_sql(evaluation_sql.ROC_AUC, data).to_pylist()
    )
    estimates = collect_sorted_tuples(evaluation.roc_auc_approx(spark, data))
    assert estimates == [pytest.approx(row, abs=0.001) for row in exact]


@pytest.mark.parametrize("area", [metrics.roc_auc, metrics.estimate_roc_auc])
def test_auc_is_null_unless_both_classes_are_present(spark, area):
    assert collect_sorted_tuples(
        area(make_scored_df(spark, [(0, 0.2), (1, None)]), ["risk"])
    ) == [("risk", 0, 1, None)]
    assert collect_sorted_tuples(area(make_scored_df(spark, []), ["risk"])) == [
        ("risk", 0, 0, None)
    ]


def test_tied_scores_produce_single_roc_curve_point(spark):
    df = make_scored_df(spark, [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1)])
    assert collect_sorted_tuples(metrics.roc_curve(df, ["risk"]).drop("scorer")) == [
        (0.1, 2, 2, 1.0, 1.0),
        (0.5, 2, 1, 1.0, 0.5),
        (0.9, 1, 0, 0.5, 0.0),
        (INF, 0, 0, 0.0, 0.0),
    ]


def test_classification_report_returns_zero_for_undefined_metrics(spark):
    df = make_scored_df(spark, [(0, 0.5), (0, 0.1), (0, 0.2), (1, 0.5)])
    assert collect_sorted_tuples(
        metrics.classification_report(df, ["risk"]).drop("scorer")
    ) == [
        ("0", 0.75, 1.0, 6 / 7, 3),
        ("1", 0.0, 0.0, 0.0, 1),
        ("accuracy", None, None, 0.75, 4),
        ("macro avg", 0.375, 0.5, 3 / 7, 4),
        ("weighted avg", 0.5625, 0.75, pytest.approx(9 / 14), 4),
    ]


def test_evaluate_scorers_matches_individual_metrics(spark):
    df = make_scored_df(spark, [(1, 0.9), (0, 0.4), (1, 0.3), (0, 0.1), (0, 0.3)])
    summary = metrics.evaluate_scorers(df, {"risk": 0.3}).first().asDict()
    threshold_metrics = metrics.threshold_metrics(df, ["risk"], [0.3]).first().asDict()
    assert summary == {**threshold_metrics, "n_rows": 5, "roc_auc": 0.75}
