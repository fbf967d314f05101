"""Training job that compares a logistic regression baseline with grid-searched boosted trees."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import MODEL_THRESHOLDS, predict_label
from riskframe.functions.draws import seeded_hash
from riskframe.functions.sql import array, literal, struct
from riskframe.kernels.growth import Setting
from riskframe.models import search
from riskframe.models.boosting import PLAIN_SETTING, fit_boosted
from riskframe.models.candidates import MAX_FIT_ROWS
from riskframe.models.importance import forest_importance, select_top_features
from riskframe.models.logistic import fit_logistic
from riskframe.models.preparation import Preprocessor
from riskframe.models.release import ModelRelease
from riskframe.models.scoring import probability
from riskframe.operators import metrics
from riskframe.operators.frames import with_columns
from riskframe.operators.neighbors import EXACT_RECALL
from riskframe.operators.resampling import ClassCounts, oversample
from riskframe.operators.scaling import apply_scales
from riskframe.operators.splits import IS_TEST, IS_TRAIN, stratified_split
from riskframe.session import run_concurrently
from riskframe.sources.schemas import KEY, LABEL
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import filter_labelled, read_final_table, write_tables
from riskframe.sources.versions import new_version, write_report

SCORES = "scores"
SCORE_SCHEMA = {
    "model": "string",
    KEY: "bigint",
    LABEL: "int",
    "split": "string",
    "probability": "double",
    "prediction": "int",
}

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    settings: Sequence[Setting] | None = None,
    ranking_setting: Setting = PLAIN_SETTING,
    neighbor_recall: float = EXACT_RECALL,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> str:
    """Fit a logistic and a boosted model to ``application_final``; returns the release folder.

    Holds out a stratified 20% test set. The training set is oversampled to balance the classes and
    standardised, then a preliminary boosted model selects the features for both final models.
    ``settings`` overrides the default grid of 48 hyperparameter combinations. Each candidate is
    fitted on at most ``max_fit_rows`` rows.
    """
    labelled_df = materialize(filter_labelled(read_final_table(spark, data)))
    preprocessor = Preprocessor.fit(labelled_df)
    split_df = stratified_split(labelled_df)
    train_df = materialize(preprocessor.numeric(split_df.where(IS_TRAIN)))
    balanced_df = materialize(
        oversample(train_df, preprocessor.names, recall=neighbor_recall)
    )
    preprocessor = preprocessor.standardized(balanced_df, preprocessor.names)
    scaled_df = apply_scales(balanced_df, preprocessor.scales)

    ranking_model = fit_boosted(scaled_df, preprocessor.names, ranking_setting)
    importance_df = forest_importance(spark, ranking_model, preprocessor.names)
    preprocessor = preprocessor.restricted(
        _select_features(importance_df) or preprocessor.names
    )
    # Synthetic rows share their source row's key, so derive a unique key for fold assignment.
    scaled_df = with_columns(scaled_df, {KEY: seeded_hash("row", KEY, "gap")})
    scaled_df = scaled_df.select(KEY, LABEL, *preprocessor.names)
    settings = settings or search.grid_settings()
    logistic_model, search_result = run_concurrently(
        spark,
        [
            partial(fit_logistic, scaled_df, preprocessor.names),
            partial(
                search.cross_validate,
                scaled_df,
                preprocessor.names,
                settings,
                max_fit_rows,
            ),
        ],
    )

    release = ModelRelease(
        preprocessor.with_gaps_as_mean(), search_result.model, logistic_model
    )
    with new_version(spark, output) as folder:
        release.save(spark, folder)
        tables = {
            "trials": search_result.table(spark),
            "feature_importance": select_top_features(importance_df),
        }
        write_tables(folder, tables | _evaluate_models(split_df, release))
        report = {
            "classes_after_oversampling": ClassCounts.of(balanced_df).sizes,
            "selected_features": preprocessor.names,
        }
        write_report(spark, folder, report | search_result.report())
    return folder


def _select_features(importance_df: DataFrame) -> list[str]:
    selected = [row.feature for row in importance_df.where("selected").collect()]
    if not selected:
        log.warning("no feature is important enough to be selected; keeping all")
    return selected


def _evaluate_models(
    split_df: DataFrame, release: ModelRelease
) -> dict[str, DataFrame]:
    """Return both models' scores on all rows, test metrics and the boosted model's ROC curve."""
    probability_columns = {
        "logistic": probability(release.logistic),
        "boosted": probability(release.boosted),
    }
    scored_df = release.preparation.as_trained(split_df).withColumns(
        probability_columns
    )
    scored_df = materialize(scored_df.select(KEY, LABEL, "split", *probability_columns))
    predictions_expr = array(
        struct(
            {
                "model": literal(name),
                "probability": name,
                "prediction": predict_label(name, threshold),
            }
        )
        for name, threshold in MODEL_THRESHOLDS.items()
    )
    return {
        SCORES: scored_df.selectExpr("*", f"inline({predictions_expr})").select(
            *SCORE_SCHEMA
        ),
        "test_metrics": metrics.evaluate_scorers(
            scored_df.where(IS_TEST), MODEL_THRESHOLDS
        ),
        "test_roc_curve": metrics.roc_curve(scored_df.where(IS_TEST), ["boosted"]),
    }
