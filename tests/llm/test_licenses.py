import math
import random
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pytest

from riskframe.llm import queries
from riskframe.llm.kernels.template_index import TemplateIndex, bands_needed
from riskframe.llm.license_templates import TEMPLATES
from riskframe.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"é😀 {generate_text(n, n)}\n{text} {generate_text(n, 9)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    for n, (name, template) in enumerate(TEMPLATES):
        (notice,) = actual[n].notices
        assert (notice.license, notice.containment, actual[n].licenses) == (
            name,
            1,
            [name],
        )
        assert texts[n][notice.start : notice.end] == template.rstrip(".")


@pytest.mark.parametrize("n_words", [3, 12, 50, 200])
def test_containment_of_mutated_templates_matches_brute_force(n_words):
    rng = random.Random(n_words)
    template_words = [f"term{n}" for n in range(n_words)]
    template_bigrams = set(pairwise(template_words))
    window_size = math.ceil(1.25 * (n_words - 1))
    # Synthetic noise: word substitutions and insertions.
    mutations = [lambda word: word] * 22 + [
        lambda word: "other",
        lambda word: f"{word} extra",
    ]
    texts = [
        " ".join(
            [
                generate_text(n, n),
                *(rng.choice(mutations)(word) for word in template_words),
                generate_text(n, 7),
            ]
        )
        for n in range(150)
    ]
    actual = TemplateIndex([("Own", " ".join(template_words))], 80, 1e-6).scan(
        pa.array(texts)
    )
    for text, notices in zip(texts, actual):
        text_bigrams = list(pairwise(text.split()))
        max_overlap = max(
            len(template_bigrams.intersection(text_bigrams[i : i + window_size]))
            for i in range(len(text_bigrams))
        )
        expected = (
            [max_overlap / len(template_bigrams)]
            if 100 * max_overlap >= 80 * len(template_bigrams)
            else []
        )
        assert [notice["containment"] for notice in notices] == expected
    assert 10 < sum(map(len, actual)) < len(texts)


def test_band_count_is_minimal_for_target_collision_probability():
    n_bands = bands_needed(0.2, 1e-6)
    assert 0.96**n_bands <= 1e-6 < 0.96 ** (n_bands - 1)


def test_handles_edge_case_rows(spark):
    multi_notice_text = (
        "ALL RIGHTS\u00a0RESERVED! "
        + EDGE_CASE_TEXTS[-1]
        + "“the mit\nlicense”; all rights reserved"
    )
    result_df = scan_licenses(
        make_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, multi_notice_text, multi_notice_text],
            ids=[1] * 9 + [None],
        )
    )
    names = [[notice.license for notice in row.notices] for row in result_df.collect()]
    assert (
        sorted(names)
        == [[]] * 8 + [["All-Rights-Reserved", "MIT", "All-Rights-Reserved"]] * 2
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_custom_templates(spark):
    docs_df = make_documents_df(spark, ["For our staff only."])
    assert scan_licenses(
        docs_df, [("B", "staff only"), ("A", "staff only")]
    ).first().licenses == ["A"]
    assert scan_licenses(docs_df, []).first().licenses == []
    with pytest.raises(ValueError, match="fewer than 2 words"):
        scan_licenses(docs_df, [("A", "staff")])


def test_detects_license_notices_in_shared_dataset(spark, data):
    result_pdf = queries.document_licenses(spark, data).toPandas()
    result_pdf = result_pdf.merge(pd.read_parquet(f"{data}/documents.parquet"))
    for name, phrase in [("MIT", "the mit license"), ("CC-BY-NC-4.0", "cc by-nc 4.0")]:
        has_phrase = result_pdf.text.str.lower().str.contains(phrase, regex=False)
        assert (
            has_phrase.any()
            and result_pdf.licenses[has_phrase].str.contains(name).all()
        )
    assert not result_pdf.n_notices[
        ~result_pdf.text.str.contains("(?i)licen|rights")
    ].any()
