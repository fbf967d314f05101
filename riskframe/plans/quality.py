"""Data quality reports and individual cleaning steps for the raw source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profiling, quantiles
from riskframe.operators.cleaning import (
    nullify_invalid_numbers,
    clean_table,
    drop_blank_rows,
)
from riskframe.operators.encoding import category_sizes
from riskframe.operators.repair import cap_outliers, impute_missing
from riskframe.sources.schemas import CATEGORICAL_COLUMNS
from riskframe.sources.tables import read_applications, read_source, read_sources


def cleaning_report(spark: SparkSession, data: str) -> DataFrame:
    """Report input, blank, duplicate and output row counts for each source table."""
    return profiling.profile_tables(
        read_sources(spark, data), profiling.profile_row_counts
    )


def invalid_values_report(spark: SparkSession, data: str) -> DataFrame:
    """Count the infinite and negative values that cleaning nullifies in each numeric column."""
    return profiling.profile_tables(
        read_sources(spark, data), profiling.profile_invalid_values
    )


def missing_value_profile(spark: SparkSession, data: str) -> DataFrame:
    """Report each source column's missing-value ratio and whether it is too sparse to keep."""
    return profiling.profile_tables(
        read_sources(spark, data), profiling.profile_missing_values
    )


def amount_quartiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute the exact median and quartiles of the valid values in each amount column."""
    return quantiles.quartile_report(_read_valid_amounts(spark, data))


def amount_quartiles_approx(spark: SparkSession, data: str) -> DataFrame:
    """Approximate ``amount_quartiles`` in fewer passes, with at most 0.001 relative rank error."""
    return quantiles.quartile_report(
        _read_valid_amounts(spark, data), quantiles.RANK_ERROR
    )


def standardize_categories(spark: SparkSession, data: str) -> DataFrame:
    """Standardize category spellings and count the rows in each resulting category."""
    return category_sizes(
        read_applications(spark, data, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS
    )


def clean_installments(spark: SparkSession, data: str) -> DataFrame:
    """Drop blank and duplicate payment rows and set invalid numeric values to null."""
    return clean_table(read_source(spark, data, "installments_payments"))


def fill_missing_values(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing bureau values with the median for numbers and 'Unknown' for strings."""
    bureau_df = drop_blank_rows(read_source(spark, data, "bureau"))
    return impute_missing(
        bureau_df, ["days_credit", "amt_credit_sum", "amt_credit_sum_debt"]
    )


def cap_payment_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Clip the installment and payment amounts to [Q1 - 1.5 * IQR, Q3 + 1.5 * IQR]."""
    payments_df = read_source(spark, data, "installments_payments")
    return cap_outliers(payments_df, ["amt_instalment", "amt_payment"])


def _read_valid_amounts(spark: SparkSession, data: str) -> Mapping[str, DataFrame]:
    return {
        name: nullify_invalid_numbers(df.select(df.colRegex("`amt_.*`")))
        for name, df in read_sources(spark, data).items()
    }
