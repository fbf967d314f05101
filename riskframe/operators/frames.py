"""DataFrame helpers shared by the operators. Expressions are SQL strings keyed by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.functions.sql import array, alias_expressions, quote_identifier, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace or add columns in one projection."""
    if exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(exprs))
    return df.selectExpr(*alias_expressions(_passthrough_exprs(df) | exprs))


def with_expensive_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Like ``with_columns``, but evaluate each expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that references it, and a filter on
    many such columns takes exponential time to plan. A generator blocks this predicate pushdown.
    """
    computed_df = df.selectExpr("*", f"explode(array({struct(exprs)})) AS _once")
    field_exprs = {name: f"_once.{quote_identifier(name)}" for name in exprs}
    return computed_df.selectExpr(
        *alias_expressions(_passthrough_exprs(df) | field_exprs)
    )


def aggregate(data: DataFrame | GroupedData, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Compute named aggregates per group, or over a whole DataFrame."""
    return data.agg(*map(F.expr, alias_expressions(agg_exprs)))


def aggregate_rows(df: DataFrame, row_exprs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute one row of global aggregates per mapping in one pass, even if ``df`` is empty."""
    return df.selectExpr(f"{array(map(struct, row_exprs))} AS _rows").selectExpr(
        "inline(_rows)"
    )


def _passthrough_exprs(df: DataFrame) -> dict[str, str]:
    return {name: quote_identifier(name) for name in df.columns}
