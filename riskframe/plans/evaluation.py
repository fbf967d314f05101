"""Metrics for how well external agency risk scores and the stored models predict default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import MODEL_THRESHOLDS
from riskframe.jobs import export
from riskframe.models.release import LOGISTIC_TABLE, TREES_TABLE
from riskframe.models.scoring import probability
from riskframe.operators import metrics
from riskframe.operators.frames import with_columns
from riskframe.plans.scoring import prepare_table_and_release
from riskframe.sources.schemas import CATEGORICAL_COLUMNS
from riskframe.sources.tables import (
    filter_labelled,
    read_labelled_applications,
    ensure_label_column,
)

AGENCIES = ("ext_risk_1", "ext_risk_2", "ext_risk_3")


def threshold_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute each agency's confusion matrix, accuracy and F1 at both decision thresholds."""
    thresholds = sorted(MODEL_THRESHOLDS.values())
    return metrics.threshold_metrics(
        _read_agency_scores(spark, data), AGENCIES, thresholds
    )


def classification_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each agency's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.classification_report(_read_agency_scores(spark, data), AGENCIES)


def roc_auc(spark: SparkSession, data: str) -> DataFrame:
    """Compute each agency's exact area under the ROC curve."""
    return metrics.roc_auc(_read_agency_scores(spark, data), AGENCIES)


def roc_auc_approx(spark: SparkSession, data: str) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.001 without sorting the scores."""
    return metrics.estimate_roc_auc(_read_agency_scores(spark, data), AGENCIES)


def roc_curve(spark: SparkSession, data: str) -> DataFrame:
    """Return every point on each agency's ROC curve."""
    return metrics.roc_curve(_read_agency_scores(spark, data), AGENCIES)


def evaluate_exported_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Compute the stored model's confusion matrix, accuracy and ROC-AUC on the full training table."""
    return export.evaluate(export.predict(*prepare_table_and_release(spark, data)))


def compare_stored_models(spark: SparkSession, data: str) -> DataFrame:
    """Compare the stored logistic and boosted models on accuracy, F1 and ROC-AUC."""
    features_df, release = prepare_table_and_release(
        spark, data, [TREES_TABLE, LOGISTIC_TABLE]
    )
    labelled_df = filter_labelled(release.preparation.aligned(features_df))
    scores = {
        "logistic": probability(release.logistic),
        "boosted": probability(release.boosted),
    }
    return metrics.evaluate_scorers(
        labelled_df.withColumns(scores), MODEL_THRESHOLDS
    ).selectExpr(
        "scorer AS model",
        "threshold",
        "n_rows",
        "nvl(accuracy, 0) AS accuracy",
        "f1",
        "roc_auc",
    )


def risk_by_segment(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate predicted and observed default risk by applicant category for a dashboard."""
    scored_df = ensure_label_column(
        export.predict(*prepare_table_and_release(spark, data))
    )
    return metrics.risk_by_segment(scored_df, CATEGORICAL_COLUMNS)


def _read_agency_scores(spark: SparkSession, data: str) -> DataFrame:
    """Read labelled applications, setting agency scores outside [0, 1] to null."""
    scores = {
        name: f"IF({name} >= 0 AND {name} <= 1, {name}, NULL)" for name in AGENCIES
    }
    return with_columns(read_labelled_applications(spark, data, AGENCIES), scores)
