"""Medians and quartiles with linear interpolation, exact unless a rank error is allowed."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.sql import quote_identifier
from riskframe.operators.frames import union_all
from riskframe.operators.ranks import RankedValues, unpivot_to_series
from riskframe.sources.tables import create_small_df

QUARTILES = (0.25, 0.5, 0.75)
# Maximum rank error of approximate quantiles, as a fraction of the value count.
RANK_ERROR = 0.001

_KEY_SCHEMA = {"table_name": "string", "column_name": "string"}
_STATS_SCHEMA = {
    "n_values": "bigint",
    "q1": "double",
    "median": "double",
    "q3": "double",
}


def quantile_ranks(n: int, p: float) -> tuple[int, int]:
    """Return the two zero-based ranks that bracket quantile ``p`` of ``n`` sorted values."""
    position = p * (n - 1)
    return math.floor(position), math.ceil(position)


def interpolate(
    value_at_rank: Callable[[int], float], n: int, p: float
) -> float | None:
    """Interpolate quantile ``p`` of ``n`` sorted values from a rank lookup; None if ``n`` is 0."""
    if n == 0:
        return None
    low_rank, high_rank = quantile_ranks(n, p)
    low = value_at_rank(low_rank)
    high = value_at_rank(high_rank)
    weight = p * (n - 1) - low_rank
    return low if low == high else low * (1 - weight) + high * weight


def series_quantiles(
    ranked: RankedValues, n_series: int, probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Compute quantiles for series 0 to ``n_series - 1``, sharing the passes over the data."""
    sizes = [ranked.counts(series).present for series in range(n_series)]
    values = ranked.at(
        {
            series: [rank for p in probabilities for rank in quantile_ranks(n, p) if n]
            for series, n in enumerate(sizes)
        }
    )
    return [
        [interpolate(values[series].get, n, p) for p in probabilities]
        for series, n in enumerate(sizes)
    ]


def column_quantiles(
    df: DataFrame, exprs: Sequence[str], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Compute exact quantiles of each expression, ignoring nulls. Values must not be NaN."""
    return series_quantiles(
        RankedValues(unpivot_to_series(df, exprs)), len(exprs), probabilities
    )


def quartile_report(
    tables: Mapping[str, DataFrame], rank_error: float = 0.0
) -> DataFrame:
    """Report quartiles for every column of the given numeric tables, which must not contain NaN."""
    keys, values_df = _unpivot_tables(tables)
    ranked = RankedValues(values_df, rank_error)
    quartiles = series_quantiles(ranked, len(keys), QUARTILES)
    rows = [
        (*key, ranked.counts(i).present, *quartiles[i]) for i, key in enumerate(keys)
    ]
    return create_small_df(values_df.sparkSession, rows, _KEY_SCHEMA | _STATS_SCHEMA)


def _unpivot_tables(
    tables: Mapping[str, DataFrame],
) -> tuple[list[tuple[str, str]], DataFrame]:
    """Unpivot each column to a series; return the (table, column) keys and the unioned rows."""
    keys, series_dfs = [], []
    for table_name, df in tables.items():
        series_dfs.append(
            unpivot_to_series(df, map(quote_identifier, df.columns), first=len(keys))
        )
        keys += [(table_name, column) for column in df.columns]
    return keys, union_all(series_dfs)
