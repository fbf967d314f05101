"""Extract PII mentions and candidate identifiers, with their offsets and context words.

The patterns return the leftmost-longest matches of the simplified regexes in their comments. They
never backtrack or restart inside a run of matching characters, so matching takes linear time even
when the whole text is a single run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sql import array, literal, struct
from riskframe.operators.frames import aggregate

CANDIDATE = "identifier"
WORD = r"[\p{L}\p{N}]++"
# Number of characters searched for two context words on each side of a mention.
CONTEXT_CHARACTERS = 80


class EntityRecognizer(NamedTuple):
    """Regex recognizer with SQL predicates to prefilter texts (``hint``) and validate matches (``check``)."""

    name: str
    hint: str
    pattern: str
    check: str


DIGITS = "regexp_replace(value, '[^0-9]', '')"
LUHN_TERMS = (
    f"transform(split(reverse({DIGITS}), ''), "
    "(digit, place) -> IF(place % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0)))"
)
PASSES_LUHN = f"aggregate({LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0"

BASE_RECOGNIZERS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    EntityRecognizer(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    # [0-9]+(\.[0-9]+){3}
    EntityRecognizer(
        "ip",
        "true",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    # [0-9]([ -]?[0-9])+
    EntityRecognizer(
        "card",
        "true",
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length({DIGITS}) BETWEEN 16 AND 19, {PASSES_LUHN}, false)",
    ),
    EntityRecognizer(
        "phone",
        "contains(text, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({DIGITS}) BETWEEN 8 AND 15",
    ),
)

# Alphanumeric runs joined by single punctuation characters and containing a digit, @ or _. Digit
# groups may also be joined by a space.
CANDIDATE_RECOGNIZER = EntityRecognizer(
    CANDIDATE,
    "true",
    r"(?<![A-Za-z0-9])(?<![A-Za-z][./+-])(?=(?:[A-Za-z]++[./+-]?+)*+[0-9@_])(?<!\p{L})"
    r"@?[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++|(?<=[0-9]) [0-9]++)*+",
    "length(value) >= 5",
)
RECOGNIZERS = (*BASE_RECOGNIZERS, CANDIDATE_RECOGNIZER)

# Unicode letters and digits, including internal punctuation. Spaces (except between digit groups),
# brackets, double quotes and separators such as commas, colons and equals signs end a token.
TOKEN_RECOGNIZER = EntityRecognizer(
    CANDIDATE,
    "true",
    r"@?[\p{L}\p{M}\p{N}]++"
    r"(?:(?:[._@/+!#$%&*?~^'’\\-]++|(?<=[0-9]) (?=[0-9]))[\p{L}\p{M}\p{N}]++)*+",
    "true",
)


def extract_words(text_expr: str) -> str:
    """Build a SQL expression that extracts the lowercase words from a text."""
    return f"regexp_extract_all(lower({text_expr}), {literal(WORD)}, 0)"


def find_mentions(texts_df: DataFrame) -> DataFrame:
    """Extract mentions from ``(key, text)`` rows.

    Returns ``key, kind, value, start, end`` and the context words ``before`` and ``after``. Offsets
    are in code points. Rows sharing a key must be identical; their mentions are deduplicated and
    counted in ``copies``. Candidates that overlap a base mention are dropped. Only mentions are
    shuffled, never the full texts.
    """
    recognizer_matches = array(map(_matches_with_gaps, RECOGNIZERS))
    matches_df = texts_df.where("text RLIKE '[0-9@_]'").selectExpr(
        "key", f"inline({recognizer_matches})"
    )
    exploded_df = matches_df.selectExpr(
        "key", "kind", "posexplode(matches) AS (number, hit)"
    )
    exploded_df = exploded_df.select("key", "kind", "number", "hit.*").where(
        "value IS NOT NULL"
    )
    checks = " ".join(
        f"WHEN '{recognizer.name}' THEN {recognizer.check}"
        for recognizer in RECOGNIZERS
    )
    before = f"right(gap, {CONTEXT_CHARACTERS})"
    after = f"left(next_gap, {CONTEXT_CHARACTERS})"
    annotated_df = exploded_df.selectExpr(
        "key",
        "kind",
        "number",
        "value",
        "length(gap) + length(value) AS step",
        f"CASE kind {checks} END AS valid",
        f"reverse(slice(reverse({extract_words(before)}), 1, 2)) AS before",
        f"slice({extract_words(after)}, 1, 2) AS after",
    )
    end_offset = "sum(step) OVER (PARTITION BY key, kind ORDER BY number) AS end"
    spans_df = (
        _deduplicate_with_counts(annotated_df)
        .repartition("key")
        .selectExpr("*", end_offset)
        .where("valid")
    )
    spans_df = spans_df.selectExpr("*", "end - length(value) AS start").drop(
        "number", "step", "valid"
    )
    return _drop_covered_candidates(spans_df)


def find_tokens(texts_df: DataFrame, base_mentions_df: DataFrame) -> DataFrame:
    """Extract all tokens that do not overlap a base mention, with the same columns as ``find_mentions``.

    All tokens are shuffled, so filter ``texts_df`` first.
    """
    matches_df = texts_df.selectExpr(
        "key", f"inline(array({_matches_with_gaps(TOKEN_RECOGNIZER)}))"
    )
    exploded_df = matches_df.selectExpr(
        "key", "kind", "posexplode(matches) AS (number, hit)"
    )
    offset_delta = "length(hit.gap) + length(hit.value) AS step"
    exploded_df = exploded_df.selectExpr(
        "key", "kind", "number", "hit.value", offset_delta
    ).where("value IS NOT NULL")
    exploded_df = _deduplicate_with_counts(exploded_df).selectExpr(
        "*", f"{extract_words('value')} AS words"
    )
    window = "OVER (PARTITION BY key ORDER BY number)"
    before, after = (
        " || ".join(
            f"nvl({window_func}(words, {offset}) {window}, array())"
            for offset in offsets
        )
        for window_func, offsets in (("lag", (2, 1)), ("lead", (1, 2)))
    )
    spans_df = exploded_df.selectExpr(
        "key",
        "kind",
        "value",
        "copies",
        f"sum(step) {window} - length(value) AS start",
        f"sum(step) {window} AS end",
        f"reverse(slice(reverse({before}), 1, 2)) AS before",
        f"slice({after}, 1, 2) AS after",
    )
    combined_df = spans_df.union(base_mentions_df.select(spans_df.columns))
    return _drop_covered_candidates(combined_df).where(f"kind = '{CANDIDATE}'")


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return aggregate(df.groupBy(df.columns), {"copies": "count(*)"})


def _matches_with_gaps(kind: EntityRecognizer) -> str:
    """Build a SQL expression for a recognizer's matches and the text between them.

    Spark does not return match offsets, so callers derive them from cumulative gap and match lengths.
    """
    pattern = literal(kind.pattern)
    zipped = f"arrays_zip(regexp_extract_all(text, {pattern}, 0), gaps, slice(gaps, 2, size(gaps)))"
    matches = f"transform(array(split(text, {pattern})), gaps -> IF(size(gaps) > 1, {zipped}, NULL))"
    match_structs = f"CAST({matches}[0] AS array<struct<value string, gap string, next_gap string>>)"
    return struct(
        {
            "kind": literal(kind.name),
            "matches": f"IF({kind.hint}, {match_structs}, NULL)",
        }
    )


def _drop_covered_candidates(mentions_df: DataFrame) -> DataFrame:
    is_base = f"kind != '{CANDIDATE}'"
    max_base_end = (
        f"max(IF({is_base}, end, NULL)) OVER (PARTITION BY key ORDER BY start)"
    )
    next_base_start = (
        f"min(IF({is_base}, start, NULL)) OVER (PARTITION BY key ORDER BY start DESC)"
    )
    flagged_df = mentions_df.selectExpr(
        "*", f"{max_base_end} > start OR {next_base_start} < end AS covered"
    )
    return flagged_df.where(f"{is_base} OR covered IS NOT TRUE").drop("covered")
