"""Expressions for normalising categorical strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskframe.functions.sql import array, case_when, literal

MISSING_CATEGORY = "Nan"

_CASED = r"[a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = rf"\A{_SPACE}++|{_SPACE}(?<!{_SPACE}{{2}}){_SPACE}*+\z"
# U+FDD0 is a Unicode noncharacter reserved for internal use, so it does not occur in real text.
_WORD_BOUNDARY_MARKER = "\ufdd0 "
# Matches printable ASCII in which every run of letters starts the string or follows a space.
_PLAIN_WORDS = r"\A(?:[a-zA-Z]*+[!-@\[-`{-~]*+(?: ++|\z))*+\z"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return _replace(text, _OUTER_SPACE, "")


def title_case(text: str) -> str:
    """Uppercase each letter not preceded by a cased letter, and lowercase the rest.

    ``initcap`` only splits words on spaces, so a temporary one is added before each run of letters.
    """
    delimited = _replace(text, f"{_CASED}++", f"{_WORD_BOUNDARY_MARKER}$0")
    return f"replace(initcap({delimited}), {literal(_WORD_BOUNDARY_MARKER)}, '')"


def standardize(text: str, missing: str | None = MISSING_CATEGORY) -> str:
    """Strip and title-case a category, filling nulls with ``missing`` unless it is None."""
    # Most categories are plain words, for which the built-ins give the same result much faster.
    fast_path = (
        f"IF(rlike({text}, {literal(_PLAIN_WORDS)}), initcap(trim({text})), NULL)"
    )
    return f"coalesce({fast_path}, {title_case(strip(text))}, {literal(missing)})"


def standardize_all(texts: Iterable[str]) -> str:
    """Apply ``standardize`` to each string in a single ``transform``, returning an array.

    With a separate expression per column, the generated code is too large for the JVM to compile.
    """
    return f"transform({array(texts)}, spelling -> {standardize('spelling')})"


def map_values(text: str, mapping: Mapping[str, float]) -> str:
    """Map a string to a number by exact match, returning null if it is not in ``mapping``."""
    return case_when(
        {
            f"{text} = {literal(category)}": number
            for category, number in mapping.items()
        }
    )


def _replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
