"""Categorical encoding and numeric scaling queries that produce model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.release import CODES_TABLE, load_release
from riskframe.operators import encoding, scaling
from riskframe.sources import csv_lines, requests
from riskframe.sources.requests import REQUEST_KEY, TEXT_COLUMNS, TEXT_FIELDS
from riskframe.sources.schemas import (
    CATEGORICAL_COLUMNS,
    KEY,
    NEW_APPLICATION_SCHEMA,
    NUMERIC_COLUMNS,
)
from riskframe.sources.scratch import materialize, new_scratch_dir
from riskframe.sources.tables import read_applications, write_table


def label_encode_categories(spark: SparkSession, data: str) -> DataFrame:
    """Label-encode application categories in sorted order, as in training, and save the mapping."""
    applications = materialize(read_applications(spark, data, CATEGORICAL_COLUMNS))
    encoded_df, codes = encoding.label_encode(applications, KEY)
    write_table(codes.table, new_scratch_dir(spark, "encoders"), CODES_TABLE)
    return encoded_df


def factorize_categories(spark: SparkSession, data: str) -> DataFrame:
    """Encode application categories in order of first appearance, with -1 for null."""
    applications = materialize(read_applications(spark, data, CATEGORICAL_COLUMNS))
    return encoding.factorize(applications, CATEGORICAL_COLUMNS, KEY)


def one_hot_requests(spark: SparkSession, data: str) -> DataFrame:
    """Return the active one-hot indicator for each valid request and text field."""
    validated_df = requests.validate_deliveries(requests.read_requests(spark, data))
    text_df = (
        validated_df.where(requests.IS_VALID)
        .select(REQUEST_KEY, *TEXT_COLUMNS)
        .distinct()
    )
    fields_df = materialize(text_df.toDF(REQUEST_KEY, *TEXT_FIELDS))
    return encoding.one_hot(fields_df, TEXT_FIELDS, REQUEST_KEY)


def standard_scale_features(spark: SparkSession, data: str) -> DataFrame:
    """Scale numeric application columns to zero mean and unit variance, and save the parameters."""
    numeric_df = scaling.zero_gaps(
        read_applications(spark, data, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )
    numeric_df = materialize(numeric_df)
    scales = scaling.fit_scales(numeric_df, NUMERIC_COLUMNS)
    scaling.save_scales(spark, scales, new_scratch_dir(spark, "scaler"))
    return scaling.apply_scales(numeric_df, scales)


def prepare_explanation_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Extract model features from untyped CSV: cast mostly numeric columns and encode the rest."""
    columns = load_release(spark, data, models=()).preparation.among(
        NEW_APPLICATION_SCHEMA
    )
    lines = csv_lines.read_application_lines(spark, data)
    records = csv_lines.get_valid_records(
        csv_lines.split_lines(lines, list(NEW_APPLICATION_SCHEMA))
    )
    fields_df = materialize(records.select("line_id", *columns))
    matrix, encoded_columns = encoding.coerce_numeric(fields_df, columns, "line_id")
    kind = F.when(F.col("feature").isin(encoded_columns), "coded").otherwise("numeric")
    unpivoted_df = matrix.unpivot("line_id", columns, "feature", "feature_value")
    return unpivoted_df.select(
        "line_id", "feature", kind.alias("kind"), "feature_value"
    )
