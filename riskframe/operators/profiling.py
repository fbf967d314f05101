"""Data quality reports for raw tables. Each scans a table once, regardless of column count."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from riskframe.functions.sql import (
    INFINITY,
    literal,
    alias_expressions,
    quote_identifier,
)
from riskframe.operators import cleaning
from riskframe.operators.frames import aggregate_rows, union_all, with_columns
from riskframe.sources.schemas import numeric_columns

# Columns with a missing ratio strictly above this threshold are too sparse to keep.
MAX_MISSING_RATIO = Fraction(3, 5)


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results with a ``table_name`` column."""
    return union_all(
        profile_fn(df).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


def profile_row_counts(df: DataFrame) -> DataFrame:
    """Count the input, blank, duplicate and remaining rows."""
    agg_exprs = {
        "n_columns": literal(len(df.columns)),
        **cleaning.build_row_count_exprs(df.columns),
    }
    return cleaning.count_occurrences(df).selectExpr(*alias_expressions(agg_exprs))


def profile_invalid_values(df: DataFrame) -> DataFrame:
    """Count missing, infinite and negative values per numeric column after deduplication."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        return {
            "column_name": literal(name),
            "n_missing": f"count(*) - count({quote_identifier(name)})",
            "n_infinite": f"count_if(abs(double({quote_identifier(name)})) = {INFINITY})",
            "n_negative": cleaning.count_negative(quote_identifier(name)),
            "exempt": literal(cleaning.is_identifier(name)),
        }

    counts_df = aggregate_rows(
        cleaning.deduplicate_rows(df), map(build_agg_exprs, numeric_columns(df))
    )
    return with_columns(
        counts_df, {"n_blanked": "n_infinite + IF(exempt, 0, n_negative)"}
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Report the null or NaN count and ratio per column, and flag columns too sparse to keep."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        n_missing = f"count(*) - count({quote_identifier(name)})"
        return {
            "column_name": literal(name),
            "n_rows": "count(*)",
            "n_missing": n_missing,
        }

    numerator, denominator = MAX_MISSING_RATIO.as_integer_ratio()
    sparsity_exprs = {
        "missing_ratio": "try_divide(n_missing, n_rows)",
        "too_sparse": f"n_missing * {denominator} > n_rows * {numerator}",
    }
    counts_df = aggregate_rows(
        cleaning.nans_to_null(df), map(build_agg_exprs, df.columns)
    )
    return with_columns(counts_df, sparsity_exprs)
