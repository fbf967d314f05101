"""Cleaning and feature attribution jobs for CSV data without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql import quote_identifier
from riskframe.models import shapley
from riskframe.models.preparation import INPUTS_COLUMN, VALUES_COLUMN
from riskframe.models.release import FEATURES_TABLE, load_trees_only, load_release
from riskframe.operators.cleaning import AuditedCleaning
from riskframe.operators.encoding import coerce_numeric
from riskframe.sources.csv_lines import (
    LINE_ID,
    read_application_lines,
    parse_untyped_records,
)
from riskframe.sources.inference import with_inferred_types
from riskframe.sources.tables import (
    find_table,
    has_table,
    materialize_to_parquet,
    write_table,
    write_tables,
)
from riskframe.sources.versions import new_version, write_report

CLEANED = "cleaned_records"
CONTRIBUTIONS = "line_contributions"
CONTRIBUTION_TABLE = {
    LINE_ID: "bigint",
    "feature": "string",
    "kind": "string",
    "feature_value": "double",
    "model_input": "double",
    "contribution": "double",
    "base_value": "double",
}


def clean(
    spark: SparkSession, data: str, output: str, *, csv_files: str | None = None
) -> str:
    """Infer the CSV schema, clean the records and return the output directory.

    Drops blank records and deduplicates on the typed values, keeping the first occurrence. Then
    replaces infinities, and negative numbers in non-identifier columns, with null.
    """
    records, columns = parse_untyped_records(
        read_application_lines(spark, data, csv_files)
    )
    audit = AuditedCleaning(
        with_inferred_types(materialize_to_parquet(records, "records"), columns),
        first=LINE_ID,
    )
    with new_version(spark, output) as version_dir:
        write_table(audit.cleaned, version_dir, CLEANED)
        dtypes = dict(audit.cleaned.drop(LINE_ID).dtypes)
        write_report(
            spark,
            version_dir,
            {**audit.figures(), "columns_out": len(dtypes), "types": dtypes},
        )
    return version_dir


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``clean``: ``line_id`` and one typed column per CSV header field."""
    return spark.read.parquet(find_table(spark, path, CLEANED))


def explain(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    *,
    csv_files: str | None = None,
) -> str:
    """Attribute each CSV line's score to a release's features and return the output directory.

    Column types are inferred from the data alone: a column is numeric if most lines hold a number
    in it, and is otherwise label-encoded in order of first appearance. Missing features default
    to 0. A tree model saved without a feature list uses the input columns, unscaled.
    """
    records, columns = parse_untyped_records(
        read_application_lines(spark, data, csv_files)
    )
    has_feature_list = has_table(spark, model, FEATURES_TABLE)
    release = (
        load_release(spark, model)
        if has_feature_list
        else load_trees_only(spark, model, columns)
    )
    preprocessor = release.preparation
    feature_columns = preprocessor.among(columns)
    raw_features = materialize_to_parquet(
        records.select(LINE_ID, *map(quote_identifier, feature_columns)), "fields"
    )
    numeric_df, encoded_columns = coerce_numeric(raw_features, feature_columns, LINE_ID)
    inputs = preprocessor.aligned(numeric_df, LINE_ID).select(
        LINE_ID, VALUES_COLUMN, INPUTS_COLUMN
    )
    shap_df = materialize_to_parquet(
        shapley.tree_shapley(inputs, release.boosted), "explained"
    )

    kinds = dict.fromkeys(preprocessor.names, "absent") | dict.fromkeys(
        feature_columns, "numeric"
    )
    kinds |= dict.fromkeys(encoded_columns, "coded")
    contributions = preprocessor.by_feature(
        shap_df.withColumn("kinds", F.lit(list(kinds.values()))),
        kind="kinds",
        feature_value=VALUES_COLUMN,
        model_input=INPUTS_COLUMN,
        contribution=shapley.CONTRIBUTIONS_COLUMN,
    )
    first_line_id, n_lines = shap_df.agg(F.min(LINE_ID), F.count("*")).first()
    example = shap_df.where(F.col(LINE_ID) == first_line_id)
    tables = {
        CONTRIBUTIONS: contributions.select(*CONTRIBUTION_TABLE),
        "influential_features": shapley.rank_by_shapley_importance(
            shap_df, preprocessor
        ),
        "example_explanation": shapley.explain_row(example, preprocessor, key=LINE_ID),
    }
    with new_version(spark, output) as version_dir:
        write_tables(version_dir, tables)
        source = FEATURES_TABLE if has_feature_list else "the data's columns, unscaled"
        write_report(
            spark,
            version_dir,
            {"n_lines": n_lines, "features_from": source, "kinds": kinds},
        )
    return version_dir
