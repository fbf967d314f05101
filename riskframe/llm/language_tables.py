"""Join-based version of the ``kernels.ppm`` code lengths, for context trees too large to broadcast.

Each context matches at most one row per byte and language, as does each suffix at the next higher
order. Only the join to the texts' n-grams has hot keys, so that join is salted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.sql import array, literal
from riskframe.llm.frames import skew_join
from riskframe.llm.kernels import ppm
from riskframe.llm.kernels.ragged import Ragged, slice_batch
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet


def code_lengths(
    texts: DataFrame, nodes: DataFrame, languages: Sequence[str], order: int
) -> DataFrame:
    """Compute ``bits``, the code length per language, for each ``_row`` with a non-empty ``text``.

    ``nodes`` holds the count ``n`` per ``lang`` and ``gram``, including all suffixes.
    """
    ngrams = materialize_to_parquet(_count_text_ngrams(texts, order), "text-grams")
    costs = _gram_bits(ngrams, nodes, languages, order)
    with_costs = skew_join(ngrams.hint("merge"), costs, "gram", "_row")
    total_bits = array(f"sum(n * bits[{i}])" for i in range(len(languages)))
    return aggregate(with_costs.groupBy("_row"), {"bits": total_bits})


def _count_text_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in slice_batch(batch, "text"):
                ngrams = ppm.extract_ngrams(
                    Ragged.from_binary(sub_batch["text"]), order
                ).sorted()
                run_starts = np.flatnonzero(ngrams.run_starts())
                columns = {
                    "_row": sub_batch["_row"].take(ngrams.owners()[run_starts]),
                    "gram": ngrams.values[run_starts],
                    "n": np.diff(run_starts, append=len(ngrams.values)),
                }
                yield pa.record_batch(columns)

    rows = texts.select("_row", "text").where("text != ''")
    return rows.mapInArrow(count_ngrams, "_row long, gram long, n long")


def _gram_bits(
    text_ngrams: DataFrame, nodes: DataFrame, languages: Sequence[str], order: int
) -> DataFrame:
    """Compute the cost in ``bits`` of each n-gram's last byte per language, from order 0 upward."""
    ngrams = materialize_to_parquet(
        text_ngrams.select("gram").distinct(), "wanted-grams"
    )
    ngram_costs, escape_costs = _compute_bit_costs(nodes)
    explode_languages = f"posexplode({array(map(literal, languages))}) AS (place, lang)"
    lower_order = None
    for length in range(order + 1):
        level = ngrams.selectExpr(f"{suffix(length)} AS gram").distinct()
        level = level.selectExpr(
            "gram", "shiftright(gram, 8) AS context", explode_languages
        )
        if lower_order is None:
            level = level.selectExpr("*", f"log2({ppm.N_SYMBOLS}) AS bits")
        else:
            level = level.selectExpr("*", f"{suffix(length - 1)} AS suffix")
            level = level.join(lower_order.hint("merge"), ["place", "suffix"])
        level = level.join(ngram_costs, ["lang", "gram"], "left")
        level = level.join(escape_costs, ["lang", "context"], "left")
        bits_expr = "coalesce(gram_bits, nvl(escape_bits, 0D) + bits) AS bits"
        lower_order = level.selectExpr("place", "gram AS suffix", bits_expr)
    agg_exprs = {"bits": "array_sort(collect_list(struct(place, bits))).bits"}
    return aggregate(
        lower_order.withColumnRenamed("suffix", "gram").groupBy("gram"), agg_exprs
    )


def _compute_bit_costs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the same n-gram and escape costs as ``ContextTree``.

    Returns the DataFrames ``(lang, gram, gram_bits)`` and ``(lang, context, escape_bits)``.
    """
    rows = nodes.selectExpr("*", "shiftright(gram, 8) AS context")
    mass_expr = "sum(n + 1) OVER (PARTITION BY lang, context) AS mass"
    rows = materialize_to_parquet(rows.selectExpr("*", mass_expr), "gram-masses")
    suffix_cases = " ".join(
        f"WHEN shiftright(context, {8 * length}) = 1 THEN {suffix(length - 1)}"
        for length in range(1, ppm.MAX_ORDER + 1)
    )
    lower_order = rows.selectExpr(
        "lang", "gram AS suffix", "n AS lower_n", "mass AS lower_mass"
    )
    with_suffix = rows.selectExpr("*", f"CASE {suffix_cases} END AS suffix")
    with_suffix = with_suffix.join(lower_order, ["lang", "suffix"], "left")
    excluded_prob = (
        f"coalesce(sum(lower_n) / max(lower_mass), count(*) / {ppm.N_SYMBOLS})"
    )
    remaining_prob = (
        f"greatest(1 - {excluded_prob}, {literal(float(np.finfo(float).eps))})"
    )
    agg_exprs = {"escape_bits": f"-log2(count(*) / max(mass) / {remaining_prob})"}
    escape_costs = materialize_to_parquet(
        aggregate(with_suffix.groupBy("lang", "context"), agg_exprs), "escapes"
    )
    return rows.selectExpr("lang", "gram", "-log2(n / mass) AS gram_bits"), escape_costs


def suffix(order: int) -> str:
    """Return SQL that truncates ``gram`` to its last byte plus ``order`` bytes of context."""
    sentinel_bit = 1 << 8 * (order + 1)
    return f"(gram & {sentinel_bit - 1}L | {sentinel_bit}L)"
