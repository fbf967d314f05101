"""Bootstrap context patterns that indicate PII, and use them to find new PII values.

A pattern is the one or two words before a mention, or the two after it. Patterns and the values
they match form a bipartite graph, over which trust propagates iteratively from the seeds (Riloff
and Jones, 1999):

- A pattern's confidence is the fraction of *all* its corpus occurrences that match a value, times
  the mean trust of those values. A common phrase that happens to precede some seeds therefore
  scores near zero, and a heavily duplicated value counts only once.
- A value's trust is 1 for a seed. Otherwise it is the probability that at least one of its
  confident patterns is correct (noisy-OR), discounted so that it decays with distance from the
  seeds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal
from riskframe.llm.frames import skew_join
from riskframe.llm.mentions import extract_words
from riskframe.operators.frames import aggregate
from riskframe.operators.prefilter import apply_bloom_filter
from riskframe.sources.tables import materialize_to_parquet

PATTERNS_SQL = """array(
    IF(size(before) > 0, element_at(before, -1) || ' _', NULL),
    IF(size(before) > 1, concat_ws(' ', before, '_'), NULL),
    IF(size(after) > 1, concat_ws(' ', '_', after), NULL)
)"""
PHRASE_HASH_SQL = "xxhash64(array_remove(split(pattern, ' '), '_')) AS phrase"


class BootstrapConfig(NamedTuple):
    """Bootstrap settings. Patterns need ``min_confidence`` and ``min_support`` trusted values."""

    rounds: int = 3
    min_confidence: float = 0.5
    min_support: int = 3
    discount: float = 0.9


class BootstrapResult(NamedTuple):
    """Confident ``patterns (pattern, confidence)`` and trusted ``values (value, trust)``."""

    patterns: DataFrame
    values: DataFrame


def learn_patterns(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> BootstrapResult:
    """Learn patterns in ``texts`` by propagating trust from the ``mentions`` marked as ``seed``.

    Patterns use ``_`` as a placeholder for the value, as in ``customer number _``.
    """
    if config.rounds < 1:
        raise ValueError("at least one round is needed")
    graph = materialize_to_parquet(
        _build_pattern_graph(texts, mentions, config), "pattern-graph"
    )
    seeds = mentions.where("seed").selectExpr("value", "1D AS trust")
    values = seeds
    trusted_edges = graph.where("seed").selectExpr("*", "1D AS trust")
    for _ in range(config.rounds):
        patterns = materialize_to_parquet(
            _confident_patterns(trusted_edges, config), "patterns"
        )
        if patterns.isEmpty():
            break
        values = seeds.unionByName(
            materialize_to_parquet(
                _score_matched_values(graph, patterns, config), "values"
            )
        )
        trusted_edges = skew_join(
            graph, _max_trust_per_value(values), "value", "pattern"
        )
    return BootstrapResult(patterns, _max_trust_per_value(values))


def _max_trust_per_value(values: DataFrame) -> DataFrame:
    return aggregate(values.groupBy("value"), {"trust": "max(trust)"})


def _confident_patterns(trusted_edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    agg_exprs = {"confidence": "round(sum(trust * weight), 9)", "support": "count(*)"}
    scored = aggregate(trusted_edges.groupBy("pattern"), agg_exprs)
    supported = scored.where(f"support >= {config.min_support}").drop("support")
    return supported.where(f"confidence >= {literal(config.min_confidence)}")


def _score_matched_values(
    graph: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    prob_all_wrong = "exp(sum(ln(greatest(1 - confidence, 1e-9))))"
    agg_exprs = {"trust": f"{literal(config.discount)} * (1 - {prob_all_wrong})"}
    return aggregate(
        skew_join(graph, patterns, "pattern", "value").groupBy("value"), agg_exprs
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build the graph as edges ``(pattern, value, seed, weight)``.

    A seed contributes ``weight`` to its pattern's confidence. Patterns that could not meet the
    thresholds even if all their values were seeds are pruned.
    """
    matches = mentions.selectExpr(
        f"explode({PATTERNS_SQL}) AS pattern", "value", "seed", "copies"
    )
    agg_exprs = {"n": "sum(copies)", "seed": "max(seed)"}
    edges = aggregate(matches.dropna().groupBy("pattern", "value"), agg_exprs)
    edges = materialize_to_parquet(edges, "pattern-uses")
    stats = aggregate(
        edges.groupBy("pattern"), {"n_uses": "sum(n)", "n_values": "count(*)"}
    )
    supported = stats.where(f"n_values >= {config.min_support}").selectExpr(
        "*", PHRASE_HASH_SQL
    )
    supported = materialize_to_parquet(supported, "varied-patterns")
    with_counts = supported.join(_phrase_counts(texts, supported), "phrase")
    scored = with_counts.selectExpr(
        "*", "least(n_uses / n_occurrences, 1D) AS precision"
    )
    candidates = scored.where(f"precision >= {literal(config.min_confidence)}")
    weights = candidates.selectExpr("pattern", "precision / n_values AS weight")
    return skew_join(edges.drop("n"), weights, "pattern", "value")


def _phrase_counts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count corpus occurrences of each candidate unigram or bigram, keyed by hash."""
    matches = apply_bloom_filter(
        extract_phrases(texts).select("phrase"), candidates, ["phrase"]
    )
    return aggregate(matches.groupBy("phrase"), {"n_occurrences": "count(*)"})


def extract_phrases(texts: DataFrame) -> DataFrame:
    """Return each text's ``key`` with the hash of every unigram and bigram as ``phrase``."""
    tokenized = texts.selectExpr(
        "key", f"explode(array({extract_words('text')})) AS words"
    )
    bigrams_expr = (
        "inline(arrays_zip(words, slice(words, 2, size(words)))) (word, next)"
    )
    bigrams = tokenized.selectExpr("key", bigrams_expr)
    # Hashing an array gives the same result as passing its elements as separate arguments.
    bigram_hash = "nvl2(next, xxhash64(word, next), NULL)"
    return bigrams.selectExpr(
        "key", f"stack(2, xxhash64(word), {bigram_hash}) AS phrase"
    )
