"""Extract tokens from the slots of high-confidence patterns, regardless of format, script or length.

A slot token may be an ordinary word, as in "reach me at home". Occurrences in a slot are always
reported. Other occurrences are reported only if the token is specific to the patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal
from riskframe.llm.bootstrapping import PATTERNS_SQL, PHRASE_HASH_SQL, extract_phrases
from riskframe.llm.frames import skew_join
from riskframe.llm.mentions import TOKEN_RECOGNIZER, find_tokens
from riskframe.operators.frames import aggregate
from riskframe.operators.prefilter import apply_bloom_filter
from riskframe.sources.tables import materialize_to_parquet

MENTION_COLUMNS = ("key", "kind", "value", "start", "end", "copies")


def find_slot_mentions(
    texts: DataFrame,
    base_mentions: DataFrame,
    patterns: DataFrame,
    min_slot_ratio: float,
) -> DataFrame:
    """Return mentions in pattern slots, plus all mentions of pattern-specific tokens.

    A token is pattern-specific if at least ``min_slot_ratio`` of its occurrences are in slots.
    Mentions that overlap ``base_mentions`` are excluded. The result may contain duplicates.
    """
    phrases = apply_bloom_filter(
        extract_phrases(texts), patterns.selectExpr(PHRASE_HASH_SQL), ["phrase"]
    )
    tokens = find_tokens(_prefilter_texts(texts, phrases), base_mentions)
    token_patterns = tokens.selectExpr(
        *MENTION_COLUMNS, f"explode({PATTERNS_SQL}) AS pattern"
    )
    slot_mentions = materialize_to_parquet(
        _filter_tokens(token_patterns, patterns, "pattern").distinct(),
        "announced-tokens",
    )

    token_expr = f"explode(regexp_extract_all(text, {literal(TOKEN_RECOGNIZER.pattern)}, 0)) AS value"
    occurrences = apply_bloom_filter(
        texts.selectExpr("key", token_expr), slot_mentions, ["value"]
    )
    occurrences = materialize_to_parquet(occurrences, "token-occurrences")
    slot_counts = aggregate(
        slot_mentions.groupBy("value"), {"n_announced": "sum(copies)"}
    )
    counts = aggregate(occurrences.groupBy("value"), {"n": "count(*)"}).join(
        slot_counts, "value"
    )
    specific_tokens = counts.where(
        f"n_announced < n AND n_announced / n >= {literal(min_slot_ratio)}"
    )
    specific_tokens = materialize_to_parquet(specific_tokens, "peculiar-tokens")
    candidate_texts = _prefilter_texts(
        texts, apply_bloom_filter(occurrences, specific_tokens, ["value"])
    )
    return slot_mentions.unionByName(
        _filter_tokens(
            find_tokens(candidate_texts, base_mentions), specific_tokens, "value"
        )
    )


def _prefilter_texts(texts: DataFrame, matches: DataFrame) -> DataFrame:
    return apply_bloom_filter(
        texts,
        materialize_to_parquet(matches.select("key").distinct(), "text-keys"),
        ["key"],
    )


def _filter_tokens(tokens: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    candidates = materialize_to_parquet(
        apply_bloom_filter(tokens, lookup_df, [join_key]), "likely-tokens"
    )
    return skew_join(candidates, lookup_df.select(join_key), join_key, "key").select(
        *MENTION_COLUMNS
    )
