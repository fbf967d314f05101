"""Global feature importance and per-application explanations for the stored models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs import explain, untyped_csv
from riskframe.jobs.feature_table import build_final_table
from riskframe.models import shapley
from riskframe.models.importance import gain_importance, select_top_features
from riskframe.models.preparation import INPUTS_COLUMN, Preprocessor
from riskframe.models.release import (
    FEATURES_TABLE,
    LOGISTIC_TABLE,
    TREES_TABLE,
    load_release_with_fallback,
    read_model_table,
)
from riskframe.operators.splits import sample_rows
from riskframe.plans.scoring import prepare_table_and_release
from riskframe.session import run_concurrently
from riskframe.sources.schemas import KEY
from riskframe.sources.scratch import materialize, new_scratch_dir
from riskframe.sources.tables import read_table
from riskframe.sources.versions import new_version


def top_feature_importance(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 20 features by split gain in the stored tree model."""
    trees, features = (
        read_model_table(spark, data, name) for name in (TREES_TABLE, FEATURES_TABLE)
    )
    return select_top_features(gain_importance(trees, features))


def tree_shapley_values(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact Shapley values of the stored tree model's margin for each application."""
    return _unpivot_contributions(*_explain_all_applications(spark, data))


def shapley_feature_importance(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 30 features by mean absolute Shapley value over all applications."""
    return shapley.rank_by_shapley_importance(*_explain_all_applications(spark, data))


def explain_one_application(
    spark: SparkSession, data: str, application: int | None = None
) -> DataFrame:
    """Return feature contributions to one application's score. Defaults to the smallest ID."""
    features_df, release = prepare_table_and_release(spark, data)
    if application is None:
        (application,) = features_df.agg(F.min(KEY)).first()
    application_df = release.preparation.aligned(features_df).where(
        F.col(KEY) == application
    )
    shapley_df = shapley.tree_shapley(application_df, release.boosted)
    return shapley.explain_row(shapley_df, release.preparation)


def linear_shapley_values(spark: SparkSession, data: str) -> DataFrame:
    """Compute Shapley values of the stored logistic model's margin per application and term."""
    features_df, release = prepare_table_and_release(spark, data, [LOGISTIC_TABLE])
    preprocessor = release.preparation
    model = release.logistic
    shapley_df = shapley.linear_shapley(
        preprocessor.aligned(features_df), model, len(preprocessor.features)
    )
    terms = [preprocessor.names[index] for index in model.weights]
    return _unpivot_contributions(shapley_df, preprocessor).where(
        F.col("feature").isin(terms)
    )


def sampled_shapley_values(spark: SparkSession, data: str) -> DataFrame:
    """Estimate model-agnostic Shapley values of predicted probabilities for 1,000 applications."""
    features_df, release = prepare_table_and_release(spark, data)
    sample_df = materialize(
        sample_rows(release.preparation.aligned(features_df), keys=features_df)
    )
    shapley_df = shapley.sampled_shapley(sample_df, release.boosted)
    return _unpivot_contributions(shapley_df, release.preparation, "in_background")


def explain_model(spark: SparkSession, data: str) -> DataFrame:
    """Write the explanation job's tables and return the feature contributions for its sample."""
    return _explain_sample(spark, data, as_trained=False)


def explain_model_as_trained(spark: SparkSession, data: str) -> DataFrame:
    """Like ``explain_model``, but for the scores from ``export_predictions_as_trained``."""
    return _explain_sample(spark, data, as_trained=True)


def explain_untyped_csv(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact Shapley values of the stored tree model's margin for each raw CSV line."""
    output_dir = untyped_csv.explain(
        spark, data, data, new_scratch_dir(spark, "explanations")
    )
    return read_table(
        spark, output_dir, untyped_csv.CONTRIBUTIONS, untyped_csv.CONTRIBUTION_TABLE
    )


def _explain_sample(spark: SparkSession, data: str, as_trained: bool) -> DataFrame:
    build_features = partial(build_final_table, spark, data, signed_days=as_trained)
    features_df, release = run_concurrently(
        spark, [build_features, partial(load_release_with_fallback, spark, data)]
    )
    with new_version(spark, new_scratch_dir(spark, "explanations")) as output_dir:
        explain.write_explanations(
            features_df, release, output_dir, as_trained=as_trained
        )
    contributions_df = read_table(
        spark, output_dir, explain.SAMPLE_CONTRIBUTIONS, explain.CONTRIBUTION_SCHEMA
    )
    return contributions_df.drop("feature_value")


def _explain_all_applications(
    spark: SparkSession, data: str
) -> tuple[DataFrame, Preprocessor]:
    features_df, release = prepare_table_and_release(spark, data)
    aligned_df = release.preparation.aligned(features_df)
    return shapley.tree_shapley(aligned_df, release.boosted), release.preparation


def _unpivot_contributions(
    shapley_df: DataFrame, preprocessor: Preprocessor, *flag_columns: str
) -> DataFrame:
    unpivoted_df = preprocessor.by_feature(
        shapley_df, model_input=INPUTS_COLUMN, contribution=shapley.CONTRIBUTIONS_COLUMN
    )
    return unpivoted_df.select(
        KEY, "feature", *flag_columns, "model_input", "contribution", "base_value"
    )
