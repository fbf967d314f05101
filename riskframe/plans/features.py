"""Feature table queries, from per-source aggregates to the final training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import feature_table
from riskframe.operators import features
from riskframe.operators.cleaning import clean_table
from riskframe.operators.repair import repair_report
from riskframe.sources import tables
from riskframe.sources.schemas import (
    APPLICATIONS_TABLE,
    FINAL_TABLE_SCHEMA,
    KEY,
    conform_to_schema,
)
from riskframe.sources.scratch import new_scratch_dir


def application_features(spark: SparkSession, data: str) -> DataFrame:
    """Return cleaned applications with standardised text, age, tenure and income ratios."""
    return features.build_application_features(
        _read_cleaned_source(spark, data, APPLICATIONS_TABLE)
    )


def bureau_features(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate credit amounts, debt and active credit ratio at other lenders per applicant."""
    return _aggregate_history(spark, data, "bureau")


def previous_application_features(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate the credit, annuity and decision time of previous applications per applicant."""
    return _aggregate_history(spark, data, "previous_application")


def installment_features(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate the completeness and timing of past instalment payments per applicant."""
    return _aggregate_history(spark, data, "installments_payments")


def card_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean credit card balance, limit and days past due per applicant."""
    return _aggregate_history(spark, data, "credit_card_balance")


def joined_features(spark: SparkSession, data: str) -> DataFrame:
    """Join each application to its four history aggregates, before imputation and capping."""
    return feature_table.join_sources(tables.read_sources(spark, data))


def final_table_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each numeric feature's drop status, imputation value and number of capped values."""
    result = feature_table.finalize_features(joined_features(spark, data))
    return repair_report(result.joined, result.feature_repairs)


def build_application_final(spark: SparkSession, data: str) -> DataFrame:
    """Run the feature job and return the output table, with dropped columns as null."""
    return _run_feature_job(spark, data)


def build_application_final_signed_days(spark: SparkSession, data: str) -> DataFrame:
    """Like ``build_application_final``, but keep negative day offsets to preserve age and tenure."""
    return _run_feature_job(spark, data, signed_days=True, file_format="parquet")


def build_application_final_approx(spark: SparkSession, data: str) -> DataFrame:
    """Like ``build_application_final``, but with approximate medians and quartiles."""
    return _run_feature_job(spark, data, exact=False, file_format="parquet")


def smoothed_ratio_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute the four smoothed ratios (denominator + 1), replacing non-finite results with 0."""
    ratios = features.TRAINING_RATIOS
    input_columns = sorted({name for pair in ratios.values() for name in pair})
    applications = tables.read_applications(
        spark, data, input_columns, optional=input_columns
    )
    ratios_df = features.with_smoothed_ratios(applications)
    return ratios_df.select(
        KEY, *[name for name in ratios if name in ratios_df.columns]
    ).fillna(0.0)


def _read_cleaned_source(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    return clean_table(tables.read_source(spark, data, table_name))


def _aggregate_history(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    return features.build_history_features(
        _read_cleaned_source(spark, data, table_name), table_name
    )


def _run_feature_job(spark: SparkSession, data: str, **options) -> DataFrame:
    output_dir = feature_table.run(
        spark, data, new_scratch_dir(spark, "features"), **options
    )
    return conform_to_schema(
        tables.read_final_table(spark, output_dir), FINAL_TABLE_SCHEMA
    )
