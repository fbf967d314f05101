"""Numeric expressions that use null as the only missing value and never fail on zero division."""

from __future__ import annotations

from riskframe.functions.sql import INFINITY, literal

DAYS_PER_YEAR = 365

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? *+\z"


def parse_number(text: str, data_type: str = "double") -> str:
    """Parse a decimal string as ``data_type``, returning null if it is malformed or does not fit.

    A plain cast would also accept strings such as "Infinity", "1d" or "0x1p3".
    """
    pattern = literal(_DECIMAL if data_type == "double" else _INTEGER)
    return f"IF(rlike({text}, {pattern}), try_cast({text} AS {data_type}), NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return f"nanvl({value}, NULL)"


def finite_or_default(value: str, otherwise: float | None = None) -> str:
    """Return the value if it is finite, else ``otherwise``."""
    return f"IF(abs(double({value})) < {INFINITY}, {value}, {literal(otherwise)})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide, returning signed infinity for a non-zero number over 0 and null for 0 over 0."""
    quotient = f"try_divide({numerator}, {denominator})"
    return nan_to_null(f"IF({denominator} = 0, ({numerator}) * {INFINITY}, {quotient})")


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 when the result is undefined, as is usual for classification metrics."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / (denominator + 1)``, or null if the result is not finite."""
    return finite_or_default(f"try_divide({numerator}, {denominator} + 1D)")


def years_ago(days: str) -> str:
    """Convert a day offset (negative in the past) to whole years ago: -731 gives 2, 1 gives -1."""
    return f"double(floor(({days}) / -{DAYS_PER_YEAR}D))"


def clip(value: str, lower: float, upper: float) -> str:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    clipped = f"least(greatest({value}, {literal(lower)}), {literal(upper)})"
    return f"IF(isnull({value}), NULL, {clipped})"


def sigmoid(margin: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"
