"""Type inference for string columns, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numbers import parse_number
from riskframe.functions.sql import array, case_when, literal, quote_identifier
from riskframe.operators.frames import aggregate, with_columns, with_expensive_columns


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each string column's type and count its missing, integer, decimal and text values."""
    type_checks = {
        "text IS NULL": "n_missing",
        f"{parse_number('text', 'bigint')} IS NOT NULL": "n_integer",
        f"{parse_number('text', 'double')} IS NOT NULL": "n_decimal",
    }
    values_df = df.selectExpr(
        f"posexplode({array(map(quote_identifier, columns))}) AS (ordinal, text)"
    )
    types_df = values_df.selectExpr(
        "ordinal", f"{case_when(type_checks, 'n_text')} AS kind"
    )
    names_expr = f"posexplode({array(map(literal, columns))}) AS (ordinal, column_name)"
    names_df = df.sparkSession.range(1, numPartitions=1).selectExpr(names_expr)
    counts_df = names_df.join(
        types_df.groupBy("ordinal", "kind").count(), "ordinal", "left"
    )
    count_exprs = {
        name: f"sum(IF(kind = '{name}', count, 0))"
        for name in [*type_checks.values(), "n_text"]
    }
    inference_rules = {
        "n_text > 0": "string",
        "n_integer > 0 AND n_decimal = 0": "bigint",
    }
    column_stats_df = aggregate(
        counts_df.groupBy("column_name", "ordinal"), count_exprs
    )
    return with_columns(
        column_stats_df, {"inferred_type": case_when(inference_rules, "double")}
    )


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to the types from ``infer_column_types``. Triggers a full scan."""
    if not columns:
        return df
    numeric_types_df = infer_column_types(df, columns).where(
        "inferred_type != 'string'"
    )
    numeric_types = numeric_types_df.select("column_name", "inferred_type").collect()
    casts = {
        name: parse_number(quote_identifier(name), dtype)
        for name, dtype in numeric_types
    }
    return with_expensive_columns(df, casts) if casts else df
