"""Character n-gram language models of allowed and blocked URLs, using only DataFrame operations.

Both are variable-order Markov models with Witten-Bell smoothing: a context gets more weight the
more often it occurs and the fewer distinct characters follow it. The remaining weight goes to the
next shorter context. Counts are kept in a DataFrame so that the models scale with the crawl.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal
from riskframe.llm.frames import skew_join
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

CLASSES = ("allow", "block")
# Uniform character probability that the empty context backs off to.
BASE_PROBABILITY = 1 / 256
CALIBRATION_FOLDS = 5
MIN_CALIBRATION_ROWS = 5


class UrlModels(NamedTuple):
    """Fitted URL models. ``counts`` has the columns ``gram``, ``n_allow`` and ``n_block``.

    The log-odds of being allowed are ``slope * (log_ratio - threshold)``.
    """

    order: int
    counts: DataFrame
    threshold: float = 0.0
    slope: float = 1.0

    def allow_probability(self) -> str:
        """Return SQL that computes the allow probability from the ``log_ratio`` column."""
        return f"1 / (1 + exp({literal(self.slope)} * ({literal(self.threshold)} - log_ratio)))"


def fit_url_models(examples: DataFrame, order: int = 4) -> UrlModels:
    """Count n-grams in all distinct ``(address, verdict)`` examples and calibrate on a 20% holdout.

    For calibration, the holdout is scored by models trained without it. Both classes' log ratios
    are assumed to be normal with equal variance and equal priors, so class imbalance adds no bias.
    If there are too few holdout examples or the classes are not separated, the threshold is 0.
    """
    valid_df = examples.select("address", "verdict").dropna().distinct()
    is_holdout = f"pmod(xxhash64(address), {CALIBRATION_FOLDS}) = 0"
    valid_df = materialize_to_parquet(
        valid_df.selectExpr("*", f"{is_holdout} AS held_out"), "url-examples"
    )
    ngrams = valid_df.selectExpr(
        "verdict", "held_out", f"explode({_char_ngrams(order)}) AS gram"
    )
    count_aggs = {f"n_{label}": f"count_if(verdict = '{label}')" for label in CLASSES}
    counts = materialize_to_parquet(
        aggregate(ngrams.groupBy("gram", "held_out"), count_aggs), "url-grams"
    )

    train_models = UrlModels(order, counts.where("NOT held_out"))
    holdout_df = valid_df.where("held_out")
    scored = holdout_df.join(log_ratios(holdout_df, train_models), "address")
    moments = {
        "n": "count(*)",
        "mean": "avg(log_ratio)",
        "variance": "var_pop(log_ratio)",
    }
    summary = aggregate(
        scored.where(f"verdict IN {CLASSES}").groupBy("verdict"), moments
    )
    class_stats = sorted(summary.where(f"n >= {MIN_CALIBRATION_ROWS}").collect())
    if len(class_stats) < 2 or class_stats[0].mean <= class_stats[1].mean:
        return UrlModels(order, counts)
    allowed, blocked = class_stats
    variance = max((allowed.variance + blocked.variance) / 2, 1e-6)
    slope = (allowed.mean - blocked.mean) / variance
    return UrlModels(order, counts, (allowed.mean + blocked.mean) / 2, slope)


def log_ratios(addresses: DataFrame, models: UrlModels) -> DataFrame:
    """Return each distinct ``address`` with ``log_ratio``, its allow/block log-likelihood ratio.

    The log ratio is normalized by the number of characters, including the end marker.
    """
    distinct_df = addresses.select("address").dropna().distinct()
    # Key n-grams by the address hash to avoid copying a long address once per character.
    keyed = materialize_to_parquet(
        distinct_df.selectExpr("address", "unhex(md5(address)) AS key"), "addresses"
    )
    ngrams = keyed.selectExpr("key", f"explode({_char_ngrams(models.order)}) AS gram")
    # Hint a merge join: Spark estimates exploded rows from the input size and might broadcast them.
    scored_ngrams = skew_join(
        ngrams.hint("merge"), _ngram_log_ratios(ngrams, models), "gram", "key"
    )
    means = aggregate(
        scored_ngrams.groupBy("key"), {"log_ratio": "round(avg(log_ratio), 9)"}
    )
    return keyed.join(means, "key").drop("key")


def _char_ngrams(order: int) -> str:
    """Return SQL for the ``order + 1`` character n-grams of ``address``, padded at both ends."""
    padded = f"repeat(char(2), {order}) || address || char(3)"
    return f"regexp_extract_all({padded}, '(?s)(?=(.{{{order + 1}}})).', 1)"


def _ngram_log_ratios(query_ngrams: DataFrame, models: UrlModels) -> DataFrame:
    """Compute the log ratio of each n-gram's last character, interpolating from the empty context.

    Each context window and suffix join key has at most one row per character, so no key is skewed.
    """
    sum_aggs = {f"n_{label}": f"sum(n_{label})" for label in CLASSES}
    zero_counts = query_ngrams.selectExpr(
        "gram", *[f"0L AS {column}" for column in sum_aggs]
    )
    ngrams = models.counts.select("gram", *sum_aggs).unionByName(zero_counts)
    ngrams = materialize_to_parquet(
        aggregate(ngrams.groupBy("gram"), sum_aggs), "scored-grams"
    )
    lower_order = None
    for length in range(1, models.order + 2):
        level = ngrams.selectExpr(f"right(gram, {length}) AS gram", *sum_aggs)
        level = aggregate(level.groupBy("gram"), sum_aggs).selectExpr(
            "*", "substr(gram, 2) AS suffix"
        )
        if lower_order is None:
            level = level.selectExpr(
                "*", *[f"{literal(BASE_PROBABILITY)} p_{label}" for label in CLASSES]
            )
        else:
            level = level.join(lower_order, "suffix")
        probabilities = [
            f"{_smoothed_probability(label, length - 1)} AS p_{label}"
            for label in CLASSES
        ]
        lower_order = level.selectExpr("gram AS suffix", *probabilities)
    return lower_order.selectExpr(
        "suffix AS gram", "ln(p_allow / p_block) AS log_ratio"
    )


def _smoothed_probability(label: str, order: int) -> str:
    window = f"OVER (PARTITION BY left(gram, {order}))"
    n_total = f"sum(n_{label}) {window}"
    n_distinct = f"count_if(n_{label} > 0) {window}"
    return f"coalesce(try_divide(n_{label} + {n_distinct} * p_{label}, {n_total} + {n_distinct}), p_{label})"
