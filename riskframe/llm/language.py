"""Compression-based language identification: pick the model that encodes a text in fewest bits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.functions.sql import array, literal, quote_identifier
from riskframe.llm import language_tables
from riskframe.llm.frames import broadcast, map_texts, materialize_with_row_ids
from riskframe.llm.kernels import ppm
from riskframe.llm.kernels.ragged import Ragged, slice_batch
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
LETTER = r"\pL"
MAX_NODES = 2_000_000
N_FOLDS = 5


class LanguageModels(NamedTuple):
    """Fitted PPM models, one for each entry in the sorted ``languages`` list.

    ``nodes`` holds the count ``n`` per ``lang`` and ``gram``. ``trees`` holds the same statistics
    as one context tree per language, or is None if they are too large to broadcast.
    """

    order: int
    languages: list[str]
    nodes: DataFrame
    trees: dict[str, ppm.ContextTree] | None


def fit_languages(
    docs: DataFrame, order: int = 3, max_nodes: int = MAX_NODES
) -> LanguageModels:
    """Fit one PPM model per ``lang`` on the full ``text``, with contexts of up to ``order`` bytes.

    The context trees are broadcast if they total at most ``max_nodes`` nodes (up to 32 bytes each).
    Larger models remain a DataFrame that is joined to the texts' n-grams, which gives the same
    results but is much slower. Duplicate rows are counted each time.
    """
    return _build_models(_node_counts(docs, order).drop("fold"), order, max_nodes)


def identify_languages(
    docs: DataFrame, models: LanguageModels, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the predicted language's posterior probability under a uniform prior; ties go to
    the first language by name. Null texts and texts without letters get ``und``, a score of 0 and a
    null code length, as do all texts if no language was fitted. Prediction columns replace any
    ``keep`` columns of the same name.
    """
    if models.trees is None:
        return _identify_by_joins(docs, models, keep)
    broadcast_models = broadcast(docs.sparkSession, (models.order, models.trees))

    def predict_batch(texts: pa.Array) -> list:
        order, trees = broadcast_models.value
        if not trees:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None)]
        data = Ragged.from_binary(texts)
        bits = ppm.code_lengths(data, list(trees.values()), order)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        return [
            pc.if_else(
                has_letter,
                pa.array(list(trees)).take(bits.argmin(axis=1)),
                UNDETERMINED,
            ),
            pc.if_else(
                has_letter, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0
            ),
            pc.if_else(has_letter, min_bits / np.maximum(data.sizes, 1), None),
        ]

    return map_texts(docs, predict_batch, PREDICTION_SCHEMA, keep)


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_excess_bits: float = 64.0,
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, with all columns.

    The score is relative to the fitted languages, so an unseen script or random characters can
    still score highly. A text is therefore also rejected if its best code length exceeds its raw
    size by more than ``max_excess_bits``. This margin avoids rejecting very short texts.
    """
    other_cols = ", ".join(
        quote_identifier(name) for name in docs.columns if name != "text"
    )
    rows = docs.selectExpr(f"struct({other_cols}) AS others", "text")
    predictions = identify_languages(rows, models, keep=rows.columns)
    within_margin = (
        f"(bits_per_byte - 8) * octet_length(text) <= {literal(max_excess_bits)}"
    )
    accepted = predictions.where(f"{within_margin} AND score >= {literal(min_score)}")
    return accepted.select("others.*", "text").select(
        *map(quote_identifier, docs.columns)
    )


def filter_by_language_out_of_fold(
    docs: DataFrame, order: int = 3, max_nodes: int = MAX_NODES
) -> DataFrame:
    """Apply ``filter_by_language`` to the training data, using out-of-fold models to avoid leakage.

    Texts are assigned to folds by hash, so duplicates share a fold. Each fold is scored by models
    fitted on the other folds, so a language needs examples in at least two folds to be retained.
    """
    fold_expr = f"pmod(xxhash64(string(text)), {N_FOLDS})"
    counts = _node_counts(docs, order, fold_expr)

    def filter_fold(fold: int) -> DataFrame:
        train_counts = counts.where(f"fold != {fold}").groupBy("lang", "gram")
        models = _build_models(
            aggregate(train_counts, {"n": "sum(n)"}), order, max_nodes
        )
        return filter_by_language(docs.where(f"{fold_expr} = {fold}"), models)

    return reduce(DataFrame.union, map(filter_fold, range(N_FOLDS)))


def _node_counts(docs: DataFrame, order: int, fold_expr: str = "0") -> DataFrame:
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be 0 to {ppm.MAX_ORDER}")
    suffixes = array(map(language_tables.suffix, range(order + 1)))
    ngrams = _gram_counts(docs, order, fold_expr)
    nodes = ngrams.selectExpr("lang", "fold", f"explode({suffixes}) AS gram", "n")
    return materialize_to_parquet(
        aggregate(nodes.groupBy("lang", "fold", "gram"), {"n": "sum(n)"}), "byte-grams"
    )


def _gram_counts(docs: DataFrame, order: int, fold_expr: str) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, fold in product(batch["lang"].unique(), batch["fold"].unique()):
                in_group = pc.and_(
                    pc.equal(batch["lang"], lang), pc.equal(batch["fold"], fold)
                )
                for sub_batch in slice_batch(batch.filter(in_group), "text"):
                    ngrams = ppm.extract_ngrams(
                        Ragged.from_binary(sub_batch["text"]), order
                    ).values
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    keys = [pa.repeat(value, len(ngrams)) for value in (lang, fold)]
                    yield pa.record_batch(
                        [*keys, ngrams, counts], ["lang", "fold", "gram", "n"]
                    )

    rows = docs.selectExpr(
        "string(lang) AS lang", f"int({fold_expr}) AS fold", "string(text) AS text"
    )
    partial_counts = rows.dropna().mapInArrow(
        count_ngrams, "lang string, fold int, gram long, n long"
    )
    return aggregate(partial_counts.groupBy("lang", "fold", "gram"), {"n": "sum(n)"})


def _build_models(nodes: DataFrame, order: int, max_nodes: int) -> LanguageModels:
    if nodes.count() > max_nodes:
        languages = sorted(
            lang for (lang,) in nodes.select("lang").distinct().collect()
        )
        return LanguageModels(order, languages, nodes, None)
    trees = {
        lang: ppm.ContextTree.from_counts(
            group["gram"].to_numpy(), group["n"].to_numpy()
        )
        for lang, group in nodes.toArrow().sort_by("gram").to_pandas().groupby("lang")
    }
    return LanguageModels(order, list(trees), nodes, trees)


def _identify_by_joins(
    docs: DataFrame, models: LanguageModels, keep: Sequence[str]
) -> DataFrame:
    lang_names = array(map(literal, models.languages))
    best_lang = f"get({lang_names}, int(array_position(bits, fewest)) - 1)"
    normalizer = "aggregate(bits, 0D, (total, own) -> total + pow(2, fewest - own))"
    prediction_exprs = {
        "lang_pred": f"nvl({best_lang}, {literal(UNDETERMINED)})",
        "score": f"nvl(1 / {normalizer}, 0D)",
        "bits_per_byte": "fewest / greatest(octet_length(text), 1)",
    }
    # Alias pass-through columns by position so they cannot collide with internal column names.
    aliases = {
        name: "text" if name == "text" else f"kept_{i}"
        for i, name in enumerate(keep)
        if name.lower() not in prediction_exprs
    }
    alias_exprs = [
        f"{quote_identifier(name)} AS {alias}"
        for name, alias in aliases.items()
        if name != "text"
    ]
    rows = materialize_with_row_ids(
        docs.selectExpr(*alias_exprs, "string(text) AS text"), "texts"
    )
    with_letters = rows.where(f"text RLIKE {literal(LETTER)}")
    bits = language_tables.code_lengths(
        with_letters, models.nodes, models.languages, models.order
    )
    scored = rows.join(
        bits.selectExpr("*", "array_min(bits) AS fewest"), "_row", "left"
    )
    columns = aliases | prediction_exprs
    return scored.selectExpr(
        *[f"{expr} AS {quote_identifier(name)}" for name, expr in columns.items()]
    )
