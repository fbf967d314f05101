"""Per-key aggregations of a table with many rows per key."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sql import quote_identifier
from riskframe.operators.frames import aggregate

_MERGE_FUNCTIONS = {"sum": "sum", "count": "sum", "max": "max"}


class Aggregation(NamedTuple):
    """An aggregate over an expression's non-null values.

    If there are no such values, sum and count return 0, while mean and max return null.
    """

    statistic: Literal["mean", "max", "sum", "count"]
    value: str

    def partials(self) -> dict[str, str]:
        """Return SQL for the statistic's partial aggregates, which can be merged across batches."""
        funcs = ("sum", "count") if self.statistic == "mean" else (self.statistic,)
        return {func: f"{func}({self.value})" for func in funcs}

    def result(self, partials: Mapping[str, str]) -> str:
        """Return SQL for the final statistic, given its partial aggregates over all rows."""
        if self.statistic == "mean":
            return f"try_divide({partials['sum']}, {partials['count']})"
        if self.statistic == "sum":
            return f"coalesce({partials['sum']}, 0D)"
        return partials[self.statistic]


def aggregate_by_key(
    df: DataFrame, key: str, aggs: Mapping[str, Aggregation]
) -> DataFrame:
    """Aggregate to one row per non-null key. Map-side aggregation prevents shuffle skew."""
    return _aggregate_non_null_keys(
        df, key, {name: agg.result(agg.partials()) for name, agg in aggs.items()}
    )


def compute_partial_aggregates(
    df: DataFrame, key: str, aggs: Mapping[str, Aggregation]
) -> DataFrame:
    """Compute a batch's partial aggregates per key, to be merged later with other batches."""
    partials = {
        f"{name}_{func}": expr
        for name, agg in aggs.items()
        for func, expr in agg.partials().items()
    }
    return _aggregate_non_null_keys(df, key, partials)


def merge_partial_aggregates(
    partials_df: DataFrame, key: str, aggs: Mapping[str, Aggregation]
) -> DataFrame:
    """Merge the output of ``compute_partial_aggregates`` into final aggregates.

    Equivalent to running ``aggregate_by_key`` over all the batches.
    """

    def build_merge_expr(name: str, agg: Aggregation) -> str:
        columns = {func: quote_identifier(f"{name}_{func}") for func in agg.partials()}
        return agg.result(
            {func: f"{_MERGE_FUNCTIONS[func]}({columns[func]})" for func in columns}
        )

    return _aggregate_non_null_keys(
        partials_df,
        key,
        {name: build_merge_expr(name, agg) for name, agg in aggs.items()},
    )


def _aggregate_non_null_keys(
    df: DataFrame, key: str, agg_exprs: Mapping[str, str]
) -> DataFrame:
    return aggregate(
        df.where(f"{quote_identifier(key)} IS NOT NULL").groupBy(quote_identifier(key)),
        agg_exprs,
    )
