import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import queries
from riskframe.llm.language import fit_languages, identify_languages, filter_by_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import make_df

TRAINING_ROWS = [
    (lang, generate_text(n, 60, lang)) for lang in SYLLABLES for n in range(8)
]


def make_training_df(spark, rows):
    return make_df(spark, rows, lang="string", text="string").repartition(3)


@pytest.fixture(scope="module")
def models(spark):
    return fit_languages(
        make_training_df(
            spark, [*TRAINING_ROWS, (None, "zzz"), ("north", None), ("west", "")]
        )
    )


def reference_ppm_bits(text, examples, order=3):
    """Return the PPM method C code length in bits, backing off with an explicit exclusion set."""

    def context_symbol_pairs(text):
        padded = b"\xff" * order + text.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts = defaultdict(Counter)
    for context, symbol in (
        pair for example in examples for pair in context_symbol_pairs(example)
    ):
        for start in range(order + 1):
            counts[context[start:]][symbol] += 1
    bits = 0
    for context, symbol in context_symbol_pairs(text):
        excluded = set()
        for symbol_counts in filter(
            None, (counts[context[start:]] for start in range(order + 1))
        ):
            total_count = sum(
                n for other, n in symbol_counts.items() if other not in excluded
            ) + len(symbol_counts)
            bits -= math.log2(
                symbol_counts.get(symbol, len(symbol_counts)) / total_count
            )
            if symbol in symbol_counts:
                break
            excluded |= symbol_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(spark, models):
    texts = [generate_text(99, 20, lang) for lang in SYLLABLES] + [
        "x",
        "o",
        EDGE_CASE_TEXTS[5],
        "thorña ка",
    ]
    actual = collect_by_id(identify_languages(make_documents_df(spark, texts), models))
    assert [actual[n].lang_pred for n in range(3)] == list(SYLLABLES)
    for n, text in enumerate(texts):
        bits = {
            lang: reference_ppm_bits(
                text, [example for label, example in TRAINING_ROWS if label == lang]
            )
            for lang in SYLLABLES
        }
        min_bits = min(bits.values())
        assert actual[n].lang_pred == min(bits, key=bits.get)
        assert actual[n].bits_per_byte * len(text.encode()) == pytest.approx(min_bits)
        assert actual[n].score == pytest.approx(
            1 / sum(2 ** (min_bits - b) for b in bits.values())
        )


@pytest.mark.parametrize("order", [0, 3])
def test_join_fallback_matches_broadcast_results(spark, order):
    duplicate_lang_rows = [
        ("twin", text) for lang, text in TRAINING_ROWS if lang == "north"
    ]
    training_df = make_training_df(spark, TRAINING_ROWS + duplicate_lang_rows)
    broadcast_models, join_models = (
        fit_languages(training_df, order, max_nodes) for max_nodes in (10**6, 10)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "thorña ка",
        *[generate_text(99, 20, lang) for lang in SYLLABLES],
    ]
    docs_df = make_documents_df(spark, texts)
    passthrough_cols = ("doc_id", "_row", "score", "key")
    expected, actual = (
        identify_languages(docs_df, lang_models, passthrough_cols)
        for lang_models in (broadcast_models, join_models)
    )
    assert actual.dtypes == expected.dtypes
    actual = collect_by_id(actual)
    for n, row in collect_by_id(expected).items():
        assert actual[n][:-2] == row[:-2]
        assert actual[n].score == pytest.approx(row.score, rel=1e-9)
        assert actual[n].bits_per_byte == pytest.approx(row.bits_per_byte, abs=1e-9)
    assert join_models.trees is None


def test_join_fallback_preserves_duplicates_and_null_ids(spark, models):
    docs_df = make_documents_df(
        spark, [None, "12", *[generate_text(1, 30)] * 3], ids=[1, 2, 3, 3, None]
    )
    join_models = fit_languages(make_training_df(spark, TRAINING_ROWS), max_nodes=10)
    expected = Counter(filter_by_language(docs_df, models).collect())
    assert Counter(filter_by_language(docs_df, join_models).collect()) == expected


def test_next_byte_probabilities_sum_to_one(models):
    for tree in models.trees.values():
        for context in (b"tho", b"que", b"\xff\xff\xff", b"zzz"):
            ngrams = int.from_bytes(b"\x01" + context + b"\x00", "big") + np.arange(256)
            assert np.exp2(-tree.bits(ngrams, 3)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark, models):
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, EDGE_CASE_TEXTS), models)
    )
    assert {n for n, row in actual.items() if row.lang_pred == "und"} == {0, 1, 2, 4}
    assert all((row.score == 0) == (row.lang_pred == "und") for row in actual.values())
    docs_df = make_documents_df(
        spark, [None, "12", *[generate_text(1, 30)] * 3], ids=[1, 2, 3, 3, None]
    )
    filtered_df = filter_by_language(docs_df, models)
    assert filtered_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.score) for row in filtered_df.collect()) == {
        (3, "extra"): 2,
        (None, "extra"): 1,
    }
    assert identify_languages(make_documents_df(spark, []), models).collect() == []


def test_rejects_unknown_languages_despite_high_confidence(spark, models):
    unknown_lang_texts = [
        "漢字とかなで書かれた文章です。" * 5,
        "Zx9Qk7Vj+Wp3Yf/Kq8Xz" * 10,
    ]
    known_lang_texts = [
        "en",
        f"{generate_text(1, 40)} 漢字 Zx9Qk7Vj",
        generate_text(2, 40, "east"),
    ]
    docs_df = make_documents_df(spark, [*unknown_lang_texts, *known_lang_texts])
    assert set(
        collect_by_id(filter_by_language(docs_df, models, max_excess_bits=1e9))
    ) == {0, 1, 2, 3, 4}
    assert set(collect_by_id(filter_by_language(docs_df, models))) == {2, 3, 4}


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, ["same"])
    tied_models = fit_languages(
        make_training_df(spark, [("b", "same text"), ("a", "same text")])
    )
    assert identify_languages(docs_df, tied_models).first()[1:3] == ("a", 0.5)
    assert identify_languages(
        docs_df, fit_languages(make_training_df(spark, []))
    ).first()[1:3] == ("und", 0)


def test_held_out_accuracy_on_shared_dataset(spark, data):
    predictions_pdf = queries.document_languages(spark, data).toPandas()
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].merge(
        pd.read_parquet(f"{data}/documents.parquet")
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.95
