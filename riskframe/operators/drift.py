"""Feature drift between reference and new data, using the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numbers import finite_or_default
from riskframe.functions.sql import array, literal, quote_identifier
from riskframe.operators.frames import aggregate, with_columns
from riskframe.operators.ranks import RankedValues, unpivot_to_series

N_BINS = 10
MISSING_BIN = -1
# A value must exceed a bin edge by more than this, so that rounding errors do not change its bin.
CUT_TOLERANCE = 1e-6


def compute_decile_edges(
    reference_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Return the nine exact deciles of each column's finite values, or [] if it has none."""
    ranked = RankedValues(
        unpivot_to_series(
            reference_df,
            [finite_or_default(quote_identifier(name)) for name in columns],
        )
    )
    finite_counts = [ranked.counts(series).present for series in range(len(columns))]
    ranks = [
        [-(-k * n // N_BINS) - 1 for k in range(1, N_BINS) if n] for n in finite_counts
    ]
    values = ranked.at(dict(enumerate(ranks)))
    return {
        name: [values[i][rank] for rank in ranks[i]] for i, name in enumerate(columns)
    }


def compute_psi(
    df: DataFrame,
    is_new: str,
    bin_edges: Mapping[str, Sequence[float]],
    encoded_columns: Collection[str] = (),
) -> DataFrame:
    """Return ``n_known``, ``n_new`` and ``stability_index`` per ``feature`` and non-empty ``bin``.

    A value's bin is the number of its column's ``bin_edges`` that it exceeds, or its category code
    for ``encoded_columns``. Bin counts in both populations are smoothed by adding 0.5, which keeps
    the PSI finite. The PSI is null if either population is empty.
    """
    names = [*bin_edges, *encoded_columns]
    values_expr = array(
        finite_or_default(f"double({quote_identifier(name)})") for name in names
    )
    edges_expr = f"get({array(array(map(literal, edges)) for edges in bin_edges.values())}, series)"
    n_edges_exceeded = (
        f"size(filter({edges_expr}, cut -> value - cut > {literal(CUT_TOLERANCE)}))"
    )
    unpivoted_df = df.selectExpr(
        f"{is_new} AS is_new", f"posexplode({values_expr}) AS (series, value)"
    )
    bin_expr = f"IF(series < {len(bin_edges)}, {n_edges_exceeded}, int(value))"
    binned_df = with_columns(
        unpivoted_df, {"bin": f"nvl2(value, {bin_expr}, {MISSING_BIN})"}
    )
    count_exprs = {"n_known": "count_if(NOT is_new)", "n_new": "count_if(is_new)"}
    counts_df = aggregate(binned_df.groupBy("series", "bin"), count_exprs)
    # Each population's proportions sum to 1, so the totals cancel out of the logarithm.
    n_reference = "(n_known + 0.5D)"
    n_new = "(n_new + 0.5D)"
    new_term, reference_term = (
        f"sum({n} * ln({n_new} / {n_reference})) / sum({n})"
        for n in (n_new, n_reference)
    )
    psi_expr = (
        f"IF(sum(n_known) > 0 AND sum(n_new) > 0, {new_term} - {reference_term}, NULL)"
    )
    psi_df = counts_df.join(
        aggregate(counts_df.groupBy("series"), {"stability_index": psi_expr}), "series"
    )
    feature_expr = f"{array(map(literal, names))}[series] AS feature"
    return psi_df.selectExpr(feature_expr, "bin", *count_exprs, "stability_index")
