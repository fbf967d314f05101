"""Helpers for rendering identifiers, literals and collections as Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

INFINITY = "double('inf')"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: float | str | None) -> str:
    """Render a number, boolean, string or None as SQL that evaluates to exactly that value."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    return "NULL" if value is None else str(value)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Render each entry as ``expression AS name``."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def array(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(alias_expressions(fields))})"


def case_when(
    cases: Mapping[str, float | str], otherwise: float | str | None = None
) -> str:
    """Build a CASE expression that returns the value of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"
