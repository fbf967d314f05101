import hashlib
import random
import re
from collections import defaultdict

import pandas as pd
import pytest

from riskframe.llm import queries, queries_sql
from riskframe.llm.decontamination import find_contamination, remove_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql, make_df, collect_sorted_tuples


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id="bigint", text="string")


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower()))


def brute_force_contamination(texts, items, window=10):
    """Yield each text's word count, contaminated word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(tokenize_words, texts):
        ngrams = [
            (start, words[start : start + n])
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
        ]
        ngrams = [
            (start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in ngrams for offset in range(len(ngram))
        }
        yield len(words), sorted(matched_positions), sorted(
            {item_id for _, ngram in ngrams for item_id in item_ids_by_ngram[ngram]}
        )


@pytest.mark.parametrize("window", [1, 10, 13])
def test_contamination_matches_brute_force(spark, window):
    rng = random.Random(window)

    def random_text(n_words):
        """Use a tiny vocabulary so equal hashes, near misses and overlapping windows are common."""
        return "".join(rng.choice(["a ", "A-", "é, ", "7\n"]) for _ in range(n_words))

    benchmark_texts = [generate_text(n, n + 1, "south") for n in range(30)]
    items = list(
        enumerate(
            [
                *benchmark_texts,
                *map(random_text, range(7, 25)),
                "a " * 40,
                *EDGE_CASE_TEXTS[:6],
            ]
        )
    )
    texts = (
        [random_text(n) for n in range(120)]
        + EDGE_CASE_TEXTS
        + [text for _, text in items]
    )
    for n, benchmark_text in enumerate(benchmark_texts * 4):
        start = rng.randint(0, 4)
        passage = " ".join(benchmark_text.split()[start : start + rng.randint(8, 14)])
        texts.append(f"{generate_text(n, n % 7)} {passage} {generate_text(-n, n % 3)}")
    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items), window
        )
    )
    for n, (n_words, matched_positions, item_ids) in enumerate(
        brute_force_contamination(texts, items, window)
    ):
        assert actual[n][1:4] == (n_words, len(matched_positions), item_ids)
        assert [
            position for span in actual[n].spans for position in range(*span)
        ] == matched_positions


def test_handles_nulls_and_duplicates(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "one two"), (1, "one two"), (None, "three"), (2, None)]
    )
    texts = ["One, two!", "One, two!", "clean", "three", "four", None]
    docs_df = make_documents_df(spark, texts, ids=[1, 1, 1, None, None, 2])
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df).drop("spans")
    ) == [
        (1, 1, 0, []),
        *[(1, 2, 2, [1])] * 2,
        (2, 0, 0, []),
        (None, 1, 0, []),
        (None, 1, 1, []),
    ]
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df.select("doc_id", "text")) == [
        (1, "clean"),
        (2, None),
        (None, "four"),
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(0, 2, 0, [], [])]


def test_benchmark_overlap_matches_sql_and_brute_force(spark, data):
    docs_pdf, benchmark_pdf = (
        pd.read_parquet(f"{data}/{name}.parquet") for name in ("documents", "benchmark")
    )
    actual = collect_by_id(overlap_df := queries.benchmark_overlap(spark, data))
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP_SQL, data)
    expected = brute_force_contamination(
        docs_pdf.text, zip(benchmark_pdf.item_id, benchmark_pdf.text)
    )
    for doc_id, (n_words, matched_positions, item_ids) in zip(
        docs_pdf.doc_id, expected
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert actual[doc_id][1:] == (
            n_words,
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )
    assert any(row.contaminated for row in actual.values())
