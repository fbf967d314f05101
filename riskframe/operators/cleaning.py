"""Generic table cleaning for blank rows, duplicates, infinities and invalid negative values."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from riskframe.functions.numbers import finite_or_default, nan_to_null
from riskframe.functions.sql import INFINITY, quote_identifier
from riskframe.operators.counters import Counters
from riskframe.operators.frames import aggregate, with_columns
from riskframe.sources.schemas import float_columns, numeric_columns

COUNT_COLUMN = "_copies"


def is_identifier(column: str) -> bool:
    """Return whether the name contains 'id' anywhere. Such columns may hold negative values."""
    return "id" in column.lower()


def get_day_columns(df: DataFrame) -> list[str]:
    """Return the day-offset columns, where negative values represent the past."""
    return [name for name in df.columns if name.startswith("days_")]


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return with_columns(
        df, {name: nan_to_null(quote_identifier(name)) for name in float_columns(df)}
    )


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Remove the rows that are null or NaN in every column."""
    return df.dropna(how="all")


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop blank rows, replace NaN with null and remove exact duplicates.

    The shuffle key includes all columns, so an applicant with many rows does not cause skew.
    """
    return nans_to_null(drop_blank_rows(df)).distinct()


def nullify_invalid_numbers(df: DataFrame, signed: Collection[str] = ()) -> DataFrame:
    """Set infinities to null, along with negatives outside identifier and ``signed`` columns."""
    exprs = {
        name: finite_or_default(quote_identifier(name)) for name in float_columns(df)
    }
    for name in _get_unsigned_columns(df, signed):
        exprs[name] = (
            f"IF({quote_identifier(name)} >= 0, {exprs.get(name, quote_identifier(name))}, NULL)"
        )
    return with_columns(df, exprs)


def clean_table(df: DataFrame, signed: Collection[str] = ()) -> DataFrame:
    """Remove blank and duplicate rows, then replace invalid numbers with null.

    The order matters: rows that differ only in an invalid number are not duplicates.
    """
    return nullify_invalid_numbers(deduplicate_rows(df), signed)


def count_occurrences(df: DataFrame, first: str | None = None) -> DataFrame:
    """Return each distinct row, including the blank row, with its occurrence count.

    ``first`` optionally names a column to exclude from the grouping key. Its minimum is kept.
    """
    agg_exprs = {COUNT_COLUMN: "count(*)"} | (
        {first: f"min({quote_identifier(first)})"} if first else {}
    )
    group_columns = [quote_identifier(name) for name in df.columns if name != first]
    return aggregate(nans_to_null(df).groupBy(*group_columns), agg_exprs)


def build_row_count_exprs(columns: Collection[str]) -> dict[str, str]:
    """Build aggregates over ``count_occurrences`` for input, blank, duplicate and output counts."""
    is_blank = " AND ".join(f"{quote_identifier(name)} IS NULL" for name in columns)
    return {
        "rows_in": f"coalesce(sum({COUNT_COLUMN}), 0)",
        "blank_rows": f"coalesce(sum(IF({is_blank}, {COUNT_COLUMN}, 0)), 0)",
        "repeats_removed": f"coalesce(sum(IF({is_blank}, 0, {COUNT_COLUMN} - 1)), 0)",
        "rows_out": f"count_if(NOT ({is_blank}))",
    }


def count_negative(expr: str) -> str:
    """Return a SQL aggregate that counts finite negative values."""
    return f"count_if({expr} < 0 AND {expr} > -{INFINITY})"


class AuditedCleaning:
    """Equivalent of ``clean_table`` that collects audit metrics without an extra table scan.

    The reports in ``profiling`` return the same metrics as query results. ``first`` optionally
    names a row ID column that deduplication ignores. The duplicate with the lowest ID is kept.
    """

    def __init__(
        self, df: DataFrame, signed: Collection[str] = (), first: str | None = None
    ):
        data_columns = [name for name in df.columns if name != first]
        self._accounts = build_row_count_exprs(data_columns)
        negative_exprs = {
            name: count_negative(quote_identifier(name))
            for name in _get_unsigned_columns(df, signed)
        }
        self._counters = Counters(
            count_occurrences(df, first), self._accounts | negative_exprs
        )
        deduped_df = self._counters.rows.drop(COUNT_COLUMN).dropna(
            "all", subset=list(map(quote_identifier, data_columns))
        )
        self.cleaned = nullify_invalid_numbers(deduped_df, signed)

    def figures(self) -> Mapping[str, object]:
        """Return the metrics collected during the first action on ``cleaned``."""
        counts = self._counters.read()
        row_counts = {name: n for name, n in counts.items() if name in self._accounts}
        negative_counts = {
            name: n for name, n in counts.items() if n and name not in row_counts
        }
        return {**row_counts, "negatives_nulled": negative_counts}


def _get_unsigned_columns(df: DataFrame, signed: Collection[str]) -> list[str]:
    return [
        name
        for name in numeric_columns(df)
        if not (is_identifier(name) or name in signed)
    ]
