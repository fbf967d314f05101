"""Detect and mask personal data using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are recognized by their format. They
also serve as seeds from which ``bootstrapping`` learns context patterns that introduce identifiers
of any format. Patterns are learned from identifier-like strings: five or more ASCII characters
including a digit, @ or _. Other tokens, such as ordinary words, count as negative evidence. A
high-confidence pattern matches the token in its slot regardless of format (see ``slots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.sql import array, literal, quote_identifier
from riskframe.llm.bootstrapping import BootstrapConfig, learn_patterns
from riskframe.llm.frames import TEXT_KEY, skew_join
from riskframe.llm.mentions import CANDIDATE, RECOGNIZERS, find_mentions
from riskframe.llm.slots import find_slot_mentions
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

SPAN_COLUMNS = ("key", "kind", "start", "end")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with spans sorted by kind and then by start.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. The kinds are
    ``email``, ``ip``, ``card`` and ``phone``, which may overlap each other, and ``identifier`` for
    pattern matches and mentions of discovered values that do not overlap any of those.
    ``seeds`` optionally provides known identifiers in a ``value`` column.

    Null and empty texts have no spans. Duplicate rows and rows with a null id are preserved, and
    other columns are ignored.
    """
    kind_rank = f"array_position({array(literal(recognizer.name) for recognizer in RECOGNIZERS)}, kind)"
    sorted_spans = f"array_sort(collect_list(struct({kind_rank}, struct(kind, start, end) AS span))).span"
    spans_by_key = aggregate(
        _find_spans(docs, seeds, settings).groupBy("key"), {"spans": sorted_spans}
    )
    joined = docs.selectExpr("doc_id", f"{TEXT_KEY} AS key").join(
        spans_by_key, "key", "left"
    )
    return joined.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``docs`` with each personal data span in ``text`` replaced by a tag like ``<EMAIL>``.

    Overlapping spans are merged and tagged with the first span's kind. Null texts remain null.
    """
    preceding_window = "ORDER BY start, end DESC, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    resume_offset = (
        f"coalesce(max(end) OVER (PARTITION BY key {preceding_window}), 0) AS resume"
    )
    edit_aggs = {
        "cuts": "array_sort(collect_list(IF(start >= resume, struct(start, resume, kind), NULL)))",
        "rest": "max(end)",
    }
    edits = aggregate(
        _find_spans(docs, seeds, settings)
        .selectExpr("*", resume_offset)
        .groupBy("key"),
        edit_aggs,
    )
    joined = docs.selectExpr("struct(*) AS doc", f"{TEXT_KEY} AS key").join(
        edits, "key", "left"
    )
    # Split into a character array so that the cost of a slice does not grow with its offset.
    joined = joined.selectExpr(
        "*", "explode(array(IF(rest > 0, split(doc.text, ''), NULL))) AS chars"
    )
    gap_text = "array_join(slice(chars, cut.resume + 1, cut.start - cut.resume), '')"
    parts = f"transform(cuts, cut -> {gap_text} || '<' || upper(cut.kind) || '>')"
    masked_text = f"array_join({parts} || slice(chars, rest + 1, size(chars)), '')"
    columns = {name: f"doc.{quote_identifier(name)}" for name in docs.columns}
    columns["text"] = f"coalesce({masked_text}, doc.text)"
    return joined.selectExpr(
        *[f"{expr} AS {quote_identifier(name)}" for name, expr in columns.items()]
    )


def _find_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    texts = docs.selectExpr(f"{TEXT_KEY} AS key", "string(text) AS text")
    mentions = materialize_to_parquet(find_mentions(texts), "mentions")
    mentions = mentions.selectExpr("*", f"kind != '{CANDIDATE}' AS seed")
    base_mentions = mentions.where("seed")
    candidates = mentions.where("NOT seed")
    if seeds is not None:
        seed_values = seeds.selectExpr(
            "string(value) AS value", "true AS seed"
        ).distinct()
        flagged = candidates.drop("seed").join(
            materialize_to_parquet(seed_values, "seeds"), "value", "left"
        )
        mentions = base_mentions.unionByName(flagged.fillna({"seed": False}))
    patterns, trusted_values = learn_patterns(texts, mentions, settings)
    discovered = skew_join(
        candidates, trusted_values.select("value"), "value", "key"
    ).select(*SPAN_COLUMNS)
    if not patterns.isEmpty():
        slot_mentions = find_slot_mentions(
            texts, base_mentions, patterns, settings.min_confidence
        )
        discovered = _drop_nested_spans(
            discovered.union(slot_mentions.select(*SPAN_COLUMNS))
        )
    return base_mentions.select(*SPAN_COLUMNS).union(discovered)


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans and drop those contained in another span."""
    preceding_window = (
        "ORDER BY start, end DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_max_end = spans.selectExpr(
        "*", f"max(end) OVER (PARTITION BY key {preceding_window}) AS reach"
    )
    return with_max_end.where("reach IS NULL OR reach < end").drop("reach")
