"""Explanation job that writes the Shapley value tables used for feature attribution charts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models import shapley
from riskframe.models.preparation import INPUTS_COLUMN, VALUES_COLUMN
from riskframe.models.release import (
    LOGISTIC_TABLE,
    TREES_TABLE,
    ModelRelease,
    load_release_with_fallback,
)
from riskframe.operators.splits import SAMPLE_SIZE, sample_rows
from riskframe.sources.schemas import KEY
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import read_final_table, write_tables
from riskframe.sources.versions import new_version, write_report

SAMPLE_CONTRIBUTIONS = "sample_contributions"
CONTRIBUTION_SCHEMA = {
    KEY: "bigint",
    "feature": "string",
    "feature_value": "double",
    "model_input": "double",
    "contribution": "double",
    "base_value": "double",
}

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    *,
    as_trained: bool = False,
    sample_size: int = SAMPLE_SIZE,
    tag: str | None = None,
) -> str:
    """Explain a release on a sample of ``application_final``; returns the output folder."""
    release = load_release_with_fallback(spark, model)
    features_df = read_final_table(spark, data, release.preparation.column_types)
    with new_version(spark, output, tag) as folder:
        write_explanations(
            features_df, release, folder, as_trained=as_trained, sample_size=sample_size
        )
    return folder


def write_explanations(
    features_df: DataFrame,
    release: ModelRelease,
    folder: str,
    *,
    as_trained: bool = False,
    sample_size: int = SAMPLE_SIZE,
) -> None:
    """Write Shapley values for a sample, the top 30 features and one example explanation.

    Tree models get exact values, in margin units. Other models get model-agnostic estimates
    based only on their predictions, in probability units.
    """
    preprocessor = release.preparation
    preprocessor.among(features_df.columns)
    preprocessed_df = (
        preprocessor.as_trained(features_df)
        if as_trained
        else preprocessor.aligned(features_df)
    )
    sample_df = sample_rows(preprocessed_df, sample_size, keys=features_df).select(
        KEY, "in_background", VALUES_COLUMN, INPUTS_COLUMN
    )
    is_exact = release.boosted is not None
    if is_exact:
        shapley_df = materialize(
            shapley.tree_shapley(shapley.repartition_sample(sample_df), release.model)
        )
    else:
        shapley_df = materialize(
            shapley.sampled_shapley(materialize(sample_df), release.model)
        )

    contributions_df = preprocessor.by_feature(
        shapley_df,
        feature_value=VALUES_COLUMN,
        model_input=INPUTS_COLUMN,
        contribution=shapley.CONTRIBUTIONS_COLUMN,
    )
    min_key, n_sampled = shapley_df.agg(F.min(KEY), F.count("*")).first()
    example_df = shapley_df.where(F.col(KEY) == min_key)
    tables = {
        SAMPLE_CONTRIBUTIONS: contributions_df.select(*CONTRIBUTION_SCHEMA),
        "influential_features": shapley.rank_by_shapley_importance(
            shapley_df, preprocessor
        ),
        "example_explanation": shapley.explain_row(example_df, preprocessor, is_exact),
    }
    write_tables(folder, tables)
    model_name, unit = (
        (TREES_TABLE, "margin") if is_exact else (LOGISTIC_TABLE, "probability")
    )
    report = {
        "explained_model": model_name,
        "n_sampled": n_sampled,
        "exact": is_exact,
        "unit": unit,
    }
    write_report(features_df.sparkSession, folder, report)
