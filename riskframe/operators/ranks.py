"""Order statistics of many series at once, without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value of a column in one task. This module instead
builds a histogram in one pass, and later passes subdivide only the bins (cells) that contain a
requested rank. Each bin tracks its min and max, so a run of equal values of any length ends the
search immediately. Each pass narrows a bin by a factor of several hundred to several thousand, and
the number of bins it returns is independent of the row count.

Exact results take two to four passes. With a rank error allowed, one is usually enough.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import array, literal, struct
from riskframe.operators.frames import aggregate

CELLS_PER_DOUBLING = 64
CELLS_PER_DOUBLING_TO_ESTIMATE = 512
CELLS_PER_PASS = 1 << 18
MIN_SUBDIVISION = 256
MAX_SUBDIVISION = 8192


class ValueCounts(NamedTuple):
    """Null and non-null row counts for a series."""

    missing: int = 0
    present: int = 0

    @property
    def rows(self) -> int:
        return self.missing + self.present


class _Cell(NamedTuple):
    """A histogram bin covering ranks ``first`` to ``first + size - 1`` of one series."""

    series: int
    first: int
    size: int
    least: float
    greatest: float

    def value_near(self, rank: int, tolerance: int) -> float | None:
        """Return the bin's min or max if known to be within ``tolerance`` of ``rank``, else None."""
        n_below = rank - self.first
        n_above = self.first + self.size - 1 - rank
        if min(n_below, n_above) > tolerance and self.least != self.greatest:
            return None
        return self.least if n_below <= n_above else self.greatest


class _Histogram(NamedTuple):
    """Non-empty bins in ascending order, plus the null count."""

    sizes: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    missing: int

    def cell_of(self, series: int, rank: int, first: int = 0) -> _Cell:
        end_ranks = first + self.sizes.cumsum()
        index = end_ranks.searchsorted(rank, side="right")
        size = int(self.sizes[index])
        min_value = self.least.item(index)
        max_value = self.greatest.item(index)
        return _Cell(series, int(end_ranks[index]) - size, size, min_value, max_value)

    def counts(self) -> ValueCounts:
        return ValueCounts(self.missing, int(self.sizes.sum()))


def unpivot_to_series(
    df: DataFrame, values: Iterable[str], first: int = 0
) -> DataFrame:
    """Unpivot expressions to ``(series, value double)`` rows, numbering series from ``first``."""
    exploded_df = df.selectExpr(
        f"posexplode({array(f'double({value})' for value in values)})"
    )
    return exploded_df.selectExpr(f"pos + {first} AS series", "double(col) AS value")


class RankedValues:
    """Looks up values by rank within each series of a ``(series int, value)`` DataFrame.

    Values must be non-NaN doubles or 64-bit integers; nulls are counted but not ranked. Ranks may
    be off by a ``rank_error`` fraction of the series' value count, but results stay in order.
    The DataFrame is read once per pass, so it should be a plain scan or materialized.
    """

    def __init__(self, values: DataFrame, rank_error: float = 0.0):
        self._values = values
        self._rank_error = rank_error
        n_cells = CELLS_PER_DOUBLING_TO_ESTIMATE if rank_error else CELLS_PER_DOUBLING
        log_bin_expr = f"rint(log2(abs(double(value))) * {n_cells})"
        self._overview = _build_histograms(
            values, "series", "signum(value)", log_bin_expr
        )

    def counts(self, series: int) -> ValueCounts:
        """Return the null and non-null counts of a series without another pass over the data."""
        return (
            self._overview[series].counts()
            if series in self._overview
            else ValueCounts()
        )

    def at(self, ranks: Mapping[int, Iterable[int]]) -> dict[int, dict[int, float]]:
        """Return each series' values at the given zero-based ranks, ranked in ascending order."""
        results = {series: {} for series in ranks}
        tolerance = {s: int(self._rank_error * self.counts(s).present) for s in ranks}
        pending = [
            (self._overview[series].cell_of(series, rank), rank)
            for series, target_ranks in ranks.items()
            for rank in set(target_ranks)
        ]
        while True:
            unresolved = defaultdict(list)
            for cell, rank in pending:
                value = cell.value_near(rank, tolerance[cell.series])
                if value is None:
                    unresolved[cell].append(rank)
                else:
                    results[cell.series][rank] = value
            if not unresolved:
                return results
            sub_histograms = self._subdivide(list(unresolved))
            pending = [
                (sub_histograms[i].cell_of(cell.series, rank, cell.first), rank)
                for i, (cell, target_ranks) in enumerate(unresolved.items())
                for rank in target_ranks
            ]

    def _subdivide(self, cells: Sequence[_Cell]) -> dict[int, _Histogram]:
        n_bins = min(
            max(CELLS_PER_PASS // len(cells), MIN_SUBDIVISION), MAX_SUBDIVISION
        )
        cells_by_series = [[] for _ in range(max(cell.series for cell in cells) + 1)]
        for i, cell in enumerate(cells):
            bounds = {
                "cell": i,
                "low": cell.least,
                "high": cell.greatest,
                "size": cell.size,
            }
            cells_by_series[cell.series].append(
                struct({name: literal(bounds[name]) for name in bounds})
            )
        cells_expr = f"get({array(map(array, cells_by_series))}, series)"
        exploded_df = self._values.selectExpr("value", f"inline({cells_expr})")
        bin_expr = f"IF(size <= {n_bins}, value, floor((value - low) / (high - low) * {n_bins}))"
        return _build_histograms(
            exploded_df.where("value >= low AND value <= high"), "cell", bin_expr
        )


def _build_histograms(
    values: DataFrame, group_col: str, *bin_exprs: str
) -> dict[int, _Histogram]:
    agg_exprs = {"n": "count(*)", "low": "min(value)", "high": "max(value)"}
    bins_df = aggregate(values.groupBy(group_col, *map(F.expr, bin_exprs)), agg_exprs)
    table = bins_df.selectExpr(group_col, *agg_exprs).toArrow().sort_by("low")
    group_ids, sizes, mins, maxs = (
        column.fill_null(0).to_numpy() for column in table.columns
    )
    is_null = table["low"].is_null().to_numpy()
    histograms = {}
    for group_id in np.unique(group_ids).tolist():
        in_group = group_ids == group_id
        non_null = in_group & ~is_null
        n_missing = int(sizes[in_group & is_null].sum())
        histograms[group_id] = _Histogram(
            sizes[non_null], mins[non_null], maxs[non_null], n_missing
        )
    return histograms
