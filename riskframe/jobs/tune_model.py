"""Tune boosted-tree hyperparameters and release the best model for scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.jobs.export import predict_as_trained
from riskframe.kernels.growth import Setting
from riskframe.models import search
from riskframe.models.importance import forest_importance, select_top_features
from riskframe.models.preparation import Preprocessor
from riskframe.models.release import ModelRelease, load_release
from riskframe.operators import metrics, splits
from riskframe.operators.features import find_unavailable_ratios
from riskframe.operators.neighbors import EXACT_RECALL
from riskframe.operators.resampling import ClassCounts, rebalance
from riskframe.operators.scaling import apply_scales
from riskframe.operators.splits import IS_TEST, IS_TRAIN, IS_VALIDATION
from riskframe.sources.schemas import KEY, LABEL, string_columns
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import (
    filter_labelled,
    read_final_table,
    read_table,
    write_and_reload_table,
    write_tables,
)
from riskframe.sources.versions import new_version, write_report

SCORES = "scores"
SCORE_SCHEMA = {
    KEY: "bigint",
    LABEL: "int",
    "split": "string",
    "probability": "double",
    "prediction": "int",
}


def run(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    settings: Sequence[Setting] | None = None,
    validated: bool = False,
    neighbor_recall: float = EXACT_RECALL,
    max_fit_rows: int | None = None,
    tag: str | None = None,
) -> str:
    """Tune a boosted model on ``application_final`` and return its release directory.

    A stratified 20% test set is held out, and the rest is standardised and rebalanced.
    Hyperparameters are selected by test F1, so the reported F1 is slightly optimistic.
    ``validated`` avoids this leakage: it selects on a validation set (20% of the rest) and fits
    even the categorical encoding on training rows only. It also trains every candidate on all
    rebalanced rows and releases the best without refitting. ``settings`` overrides the 25 sampled
    candidates. For ``max_fit_rows`` see ``search.validate``.
    """
    labelled = materialize(filter_labelled(read_final_table(spark, data)))
    split_df = (
        splits.three_way_split(labelled)
        if validated
        else splits.stratified_split(labelled)
    )
    fit_df = split_df.where(IS_TRAIN).drop("split") if validated else labelled
    preprocessor = Preprocessor.fit(fit_df, smoothed_ratios=True)
    encoded = materialize(preprocessor.numeric(split_df))
    numeric_columns = [
        name for name in preprocessor.names if name not in string_columns(labelled)
    ]
    preprocessor = preprocessor.standardized(encoded.where(IS_TRAIN), numeric_columns)
    scaled = apply_scales(encoded, preprocessor.scales)
    balanced = materialize(
        rebalance(scaled.where(IS_TRAIN), preprocessor.names, neighbor_recall)
    )
    settings = settings or search.spread_settings()
    holdout = scaled.where(IS_VALIDATION if validated else IS_TEST)
    tuned = search.validate(
        balanced,
        holdout,
        preprocessor.names,
        settings,
        max_fit_rows,
        refit=not validated,
    )

    with new_version(spark, output, tag) as version_dir:
        ModelRelease(preprocessor.with_gaps_as_mean(), tuned.model).save(
            spark, version_dir
        )
        importance = forest_importance(spark, tuned.model, preprocessor.names)
        tables = {
            "trials": tuned.table(spark),
            "feature_importance": select_top_features(importance),
        }
        scored = write_and_reload_table(
            score_with_saved_release(split_df, version_dir), version_dir, SCORES
        )
        write_tables(version_dir, tables | _evaluate_model(scored))
        report = {
            "chosen_on": splits.VALIDATION if validated else splits.TEST,
            "skipped_ratios": find_unavailable_ratios(labelled),
            "classes_after_rebalancing": ClassCounts.of(balanced).sizes,
        }
        write_report(spark, version_dir, report | tuned.report())
    return version_dir


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the released model's score and the split assignment for each input application."""
    return read_table(spark, path, SCORES, SCORE_SCHEMA)


def score_with_saved_release(split_df: DataFrame, release_dir: str) -> DataFrame:
    """Load the release from ``release_dir`` and score ``split_df`` the way scoring jobs do."""
    return predict_as_trained(
        split_df, load_release(split_df.sparkSession, release_dir)
    ).select(*SCORE_SCHEMA)


def _evaluate_model(scored: DataFrame) -> dict[str, DataFrame]:
    test_df = scored.where(IS_TEST).withColumnRenamed("probability", "boosted")
    return {
        "test_metrics": metrics.evaluate_scorers(
            test_df, {"boosted": DEFAULT_THRESHOLD}
        ),
        "test_class_report": metrics.classification_report(test_df, ["boosted"]),
    }
