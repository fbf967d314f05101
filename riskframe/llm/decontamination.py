"""Finding benchmark passages in training documents, by winnowing.

Both sides keep the least k-gram hash of every window. The fingerprints are joined, and each hit is
extended word by word to both sides. No shared window can be missed, and a hit counts only if it
extends to a whole one. Words are compared by their 64-bit hashes.

The corpus is read once. A bit filter of bounded size holds back nearly all fingerprints that no
item has, so little is shuffled. The benchmark itself is joined, and may be of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.frames import (
    TEXT_KEY,
    broadcast,
    skew_join,
    map_texts,
    materialize_with_row_ids,
)
from riskframe.llm.kernels.ragged import Ragged
from riskframe.llm.kernels.winnowing import guarantee_thresholds, winnow, with_context
from riskframe.llm.kernels.words import ALPHANUMERIC, find_words
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

MAX_FILTER_WORDS = 1 << 22
FINGERPRINT_SCHEMA = (
    "fingerprint long, place long, before array<long>, onward array<long>"
)
FINGERPRINT_ARRAY_SCHEMA = f"prints array<struct<{FINGERPRINT_SCHEMA}>>"


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows, with all their columns, in which ``find_contamination`` hits no word."""
    found = find_contamination(
        docs.selectExpr(f"{TEXT_KEY} AS doc_id", "text"), benchmark, window
    )
    # Once stored, the size of this table is known, and a small one spares the texts a shuffle.
    hit = materialize_to_parquet(
        found.where("n_hit > 0").selectExpr("doc_id AS key"), "contaminated"
    )
    rows = docs.selectExpr(f"{TEXT_KEY} AS key", "struct(*) AS doc")
    return rows.join(hit, "key", "left_anti").select("doc.*")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``items`` found, and hit ``spans``.

    Words are runs of digits, letters (A to Z in lower case) and characters beyond ASCII. A word is
    hit if it lies in ``window`` consecutive words of an item of ``benchmark (item_id, text)``, or
    in all the words of a shorter item. A span has a ``start`` and an exclusive ``end``, in words.

    Null texts have no words, on either side. Repeated rows and rows without an id each get their
    result. An item is listed once, and one without an id hits words but is not listed. With an
    empty benchmark nothing is hit. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = materialize_to_parquet(
        _item_fingerprints(benchmark, window), "item-fingerprints"
    )
    scanned = materialize_with_row_ids(
        _document_fingerprints(docs, items, window), "fingerprints"
    )
    probes = scanned.selectExpr("_row", "inline(prints)")
    extended = skew_join(probes, items, "fingerprint", "_row").selectExpr(
        "_row",
        "item_id",
        "n_needed",
        f"place - {_common_prefix_length('before', 'item_before')} AS start",
        f"place + {_common_prefix_length('onward', 'item_onward')} AS end",
    )
    words = extended.where("end - start >= n_needed").selectExpr(
        "_row", "item_id", "explode(sequence(start, end - 1)) AS word"
    )
    gathered = {
        "items": "sort_array(collect_set(item_id))",
        "hit": "sort_array(collect_set(word))",
    }
    found = scanned.join(
        aggregate(words.groupBy("_row"), gathered), "_row", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(items, array()) AS items",
        "coalesce(hit, array()) AS hit",
    )
    following = "transform(hit, word -> word + 1)"
    starts = f"array_except(hit, {following})"
    ends = f"array_except({following}, hit)"
    spans = (
        f"zip_with({starts}, {ends}, (s, e) -> struct(s AS start, e AS end)) AS spans"
    )
    return found.selectExpr(
        "doc_id", "n_words", "bigint(size(hit)) AS n_hit", "items", spans
    )


def _hash_words(texts: pa.Array) -> Ragged:
    return find_words(Ragged.from_binary(texts), ALPHANUMERIC).hashes


def _common_prefix_length(ours: str, theirs: str) -> str:
    """SQL for the length of two arrays' common beginning."""
    alike = f"zip_with({ours}, {theirs}, (a, b) -> a <=> b)"
    return f"(array_position(array_append({alike}, false), false) - 1)"


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    def describe(texts: pa.Array) -> list:
        words = _hash_words(texts)
        own = guarantee_thresholds(words.sizes, window)
        parts = []
        for guarantee in np.unique(own[own > 0]).tolist():
            prints = winnow(words, guarantee)
            parts.append(prints.take(own[prints.rows] == guarantee))
        return [
            own,
            np.minimum(words.sizes, window),
            with_context(words, parts, window),
        ]

    items = map_texts(
        benchmark,
        describe,
        f"guarantee long, n_needed long, {FINGERPRINT_ARRAY_SCHEMA}",
        ["item_id"],
    )
    prints = items.selectExpr(
        "item_id", "guarantee", "n_needed", "inline(prints)"
    ).drop("place")
    return prints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    ).distinct()


def _document_fingerprints(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Each document's word count, and those of its fingerprints that an item may have."""
    n_prints, in_use = items.selectExpr("count(*)", "collect_set(guarantee)").first()
    n_words = min(1 << (4 * n_prints).bit_length(), MAX_FILTER_WORDS)
    shared = broadcast(docs.sparkSession, _build_bloom_filter(items, n_words))

    def describe(texts: pa.Array) -> list:
        words, parts = _hash_words(texts), []
        for guarantee in in_use:
            prints = winnow(words, guarantee)
            parts.append(prints.take(_might_contain(shared.value, prints.hashes)))
        return [words.sizes, with_context(words, parts, window)]

    return map_texts(docs, describe, f"n_words long, {FINGERPRINT_ARRAY_SCHEMA}")


def _build_bloom_filter(items: DataFrame, n_words: int) -> np.ndarray:
    """A fingerprint's low 12 bits name two bits, and the next ones name their 64-bit word."""
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {n}) & 63))" for n in (0, 6)
    )
    marks = items.selectExpr(
        f"shiftright(fingerprint, 12) & {n_words - 1} AS word", f"{bits} bits"
    )
    filled = aggregate(marks.groupBy("word"), {"bits": "bit_or(bits)"}).toArrow()
    words = np.zeros(n_words, np.int64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return words


def _might_contain(bit_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    words = bit_filter[fingerprints >> 12 & len(bit_filter) - 1]
    return (
        words >> (fingerprints & 63) & words >> (fingerprints >> 6 & 63) & 1
    ).astype(bool)
