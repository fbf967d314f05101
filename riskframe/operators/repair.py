"""Drop sparse columns, impute missing values and cap outliers.

The three steps are available separately, or combined as one ``ColumnRepair`` per column, with the
statistics for all columns computed in the same few passes over the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import clip, finite_or_default, nan_to_null
from riskframe.functions.sql import literal, quote_identifier
from riskframe.operators.frames import aggregate, with_columns
from riskframe.operators.profiling import MAX_MISSING_RATIO, profile_missing_values
from riskframe.operators.quantiles import column_quantiles, interpolate, quantile_ranks
from riskframe.operators.ranks import RankedValues, ValueCounts, unpivot_to_series
from riskframe.sources.schemas import string_columns
from riskframe.sources.tables import create_small_df

UNKNOWN_TEXT = "Unknown"
IQR_MULTIPLIER = 1.5
CHANGE_TOLERANCE = 1e-6


def compute_iqr_bounds(q1: float | None, q3: float | None) -> tuple[float, float]:
    """Return the bounds 1.5 * IQR beyond the quartiles; unbounded unless both are finite."""
    if q1 is None or not (math.isfinite(q1) and math.isfinite(q3)):
        return -math.inf, math.inf
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def drop_sparse_columns(df: DataFrame) -> DataFrame:
    """Drop columns with more than 60% missing values."""
    return df.drop(
        *[
            row.column_name
            for row in profile_missing_values(df).where("too_sparse").collect()
        ]
    )


def impute_missing(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Impute null or non-finite ``numeric_cols`` with the exact median, null text with 'Unknown'."""
    exprs = {name: f"double({quote_identifier(name)})" for name in numeric_cols}
    medians = column_quantiles(df, list(map(finite_or_default, exprs.values())), [0.5])
    imputed = {
        name: finite_or_default(exprs[name], median)
        for name, (median,) in zip(numeric_cols, medians)
    }
    return with_columns(df, imputed).fillna(UNKNOWN_TEXT, string_columns(df))


def cap_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip each column to the IQR bounds of its exact quartiles. NaN becomes null."""
    exprs = [nan_to_null(quote_identifier(name)) for name in columns]
    quartiles = column_quantiles(df, exprs, [0.25, 0.75])
    capped = {
        name: clip(expr, *compute_iqr_bounds(*q))
        for name, expr, q in zip(columns, exprs, quartiles)
    }
    return with_columns(df, capped)


@dataclass(frozen=True)
class ColumnRepair:
    """Imputation and outlier capping plan for one numeric column.

    A sparse column is dropped. Otherwise, nulls are imputed with ``median``, values are clipped to
    the IQR bounds of ``q1`` and ``q3`` (the quartiles after imputation), and any infinities left
    after clipping are replaced with ``finite_median``.
    """

    name: str
    n_rows: int
    n_missing: int
    median: float | None = None
    q1: float | None = None
    q3: float | None = None
    finite_median: float | None = None

    @property
    def dropped(self) -> bool:
        return self.n_missing > MAX_MISSING_RATIO * self.n_rows

    @property
    def bounds(self) -> tuple[float, float]:
        return compute_iqr_bounds(self.q1, self.q3)

    @property
    def leaves_infinities(self) -> bool:
        return self.q1 is not None and not all(map(math.isfinite, self.bounds))

    def filled(self) -> str:
        """Return SQL that imputes the column's nulls with the median."""
        return f"coalesce({quote_identifier(self.name)}, {literal(self.median)})"

    def clipped(self) -> str:
        """Return SQL for the imputed column, clipped to its IQR bounds if it has quartiles."""
        return self.filled() if self.q1 is None else clip(self.filled(), *self.bounds)

    def repaired(self) -> str:
        """Return SQL for the column with all repairs applied."""
        if self.leaves_infinities:
            return finite_or_default(self.clipped(), self.finite_median)
        return self.clipped()

    def count_capped(self) -> str:
        """Return a SQL aggregate that counts values outside the IQR bounds."""
        lower, upper = map(literal, self.bounds)
        return f"count_if({quote_identifier(self.name)} < {lower} OR {quote_identifier(self.name)} > {upper})"


def plan_repairs(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> list[ColumnRepair]:
    """Compute a ``ColumnRepair`` for each column. The columns must not contain NaN.

    ``df`` is scanned a few times; allowing ``rank_error`` in medians and quartiles saves passes.
    """
    repairs = _compute_repairs(
        RankedValues(unpivot_to_series(df, map(quote_identifier, columns)), rank_error),
        columns,
    )
    unbounded = [repair for repair in repairs if repair.leaves_infinities]
    if not unbounded:
        return repairs
    medians = column_quantiles(
        df, [finite_or_default(repair.clipped()) for repair in unbounded], [0.5]
    )
    finite_medians = {
        repair.name: median for repair, (median,) in zip(unbounded, medians)
    }
    return [
        replace(repair, finite_median=finite_medians.get(repair.name))
        for repair in repairs
    ]


def apply_repairs(df: DataFrame, repairs: Sequence[ColumnRepair]) -> DataFrame:
    """Drop, impute and clip columns according to ``repairs``, in one projection."""
    repair_exprs = {
        repair.name: repair.repaired() for repair in repairs if not repair.dropped
    }
    return with_columns(df, repair_exprs).drop(
        *[repair.name for repair in repairs if repair.dropped]
    )


def repair_report(df: DataFrame, repairs: Sequence[ColumnRepair]) -> DataFrame:
    """Report whether each column is dropped, or else its fill value and imputed/capped counts."""
    plan_df = create_small_df(
        df.sparkSession,
        [
            (i, r.name, r.dropped, r.median, r.q1, r.q3, *r.bounds)
            for i, r in enumerate(repairs)
        ],
        {"series": "int", "feature": "string", "dropped": "boolean"}
        | dict.fromkeys(["fill_value", "q1", "q3", "low", "high"], "double"),
    )
    imputed = "coalesce(value, fill_value)"
    excess = f"greatest({nan_to_null(f'low - {imputed}')}, {nan_to_null(f'{imputed} - high')})"
    agg_exprs = {
        "n_rows": "count(*)",
        "n_filled": "count_if(value IS NULL)",
        "n_capped": f"count_if({excess} > {literal(CHANGE_TOLERANCE)})",
    }
    # The plan has one row per column, so it is small enough to broadcast.
    values_df = unpivot_to_series(df, [quote_identifier(r.name) for r in repairs]).join(
        F.broadcast(plan_df), "series"
    )
    counts_df = aggregate(values_df.groupBy("series"), agg_exprs)
    return counts_df.join(F.broadcast(plan_df), "series").selectExpr(
        "feature",
        "n_filled / n_rows AS missing_ratio",
        "dropped",
        "fill_value",
        "IF(dropped, NULL, n_filled) AS n_filled",
        "q1",
        "q3",
        "IF(dropped, NULL, n_capped) AS n_capped",
    )


def _compute_repairs(
    ranked: RankedValues, columns: Sequence[str]
) -> list[ColumnRepair]:
    """Compute each column's median and post-imputation quartiles in the same passes.

    Imputation only inserts a run of medians into the middle of the sorted values, so the
    post-imputation quartiles map to known ranks of the original column.
    """
    counts = [ranked.counts(series) for series in range(len(columns))]
    repairs = [
        ColumnRepair(name, c.rows, c.missing) for name, c in zip(columns, counts)
    ]
    required_ranks = {
        series: _get_required_ranks(counts[series])
        for series, repair in enumerate(repairs)
        if repair.n_rows and not repair.dropped
    }
    for series, values_by_rank in ranked.at(required_ranks).items():
        median = interpolate(values_by_rank.get, counts[series].present, 0.5)
        imputed_lookup = _make_imputed_lookup(values_by_rank, counts[series], median)
        q1, q3 = (
            interpolate(imputed_lookup, counts[series].rows, p) for p in (0.25, 0.75)
        )
        repairs[series] = replace(repairs[series], median=median, q1=q1, q3=q3)
    return repairs


def _rank_before_imputation(rank: int, counts: ValueCounts) -> int | None:
    """Map a rank in the imputed column to its original rank, or None for an imputed value."""
    midpoint = (counts.present + 1) // 2
    if rank < midpoint:
        return rank
    return rank - counts.missing if rank >= midpoint + counts.missing else None


def _get_required_ranks(counts: ValueCounts) -> set[int]:
    imputed_ranks = [
        *quantile_ranks(counts.rows, 0.25),
        *quantile_ranks(counts.rows, 0.75),
    ]
    original_ranks = {
        _rank_before_imputation(rank, counts) for rank in imputed_ranks
    } - {None}
    return original_ranks | set(quantile_ranks(counts.present, 0.5))


def _make_imputed_lookup(
    values_by_rank: Mapping[int, float], counts: ValueCounts, median: float
) -> Callable[[int], float]:
    return lambda rank: values_by_rank.get(
        _rank_before_imputation(rank, counts), median
    )
