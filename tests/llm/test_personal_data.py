"""All addresses, numbers and identifiers in these tests are synthetic."""

import hashlib
import random
import re

import pandas as pd

from riskframe.llm import queries
from riskframe.llm.bootstrapping import BootstrapConfig
from riskframe.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card_number(value):
    digits = extract_digits(value)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def extract_identifiers(pii_df, texts):
    spans = [
        (texts[row.doc_id], span) for row in pii_df.collect() for span in row.spans
    ]
    return sorted(
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(0)",
        "25",
        "6",
        "007",
        "1.2.3.4",
    ]
    fragments += [
        "é😀",
        "\n",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+49 30 123456",
        "10.0.0.256",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += EDGE_CASE_TEXTS[:6]
    actual = collect_by_id(
        find_personal_data(
            make_documents_df(spark, texts), settings=BootstrapConfig(rounds=1)
        )
    )
    for n, text in enumerate(texts):
        assert [
            span for span in actual[n].spans if span.kind != "identifier"
        ] == reference_pii_spans(text)


def test_masking_handles_long_repetitive_texts_and_many_matches(spark):
    non_pii_texts = ["a" * 300_000 + " @", "1" * 300_000, "1 " * 100_000]
    non_pii_texts += ["+1" + "(" * 100_000, "a." * 100_000]
    texts = [*non_pii_texts, "a@b" + ".c" * 100_000, "é 10.0.0.1 " * 20_000]
    masked = collect_by_id(mask_personal_data(make_documents_df(spark, texts)))
    assert [masked[n].text for n in range(7)] == [
        *non_pii_texts,
        "<EMAIL>",
        "é <IP> " * 20_000,
    ]


def test_bootstrapping_discovers_new_identifier_formats_from_seeds(spark):
    handles = [f"user_{n}x" for n in range(5)]
    sentences = [f"reach me at p{n}@example.org" for n in range(20)]
    sentences += [f"Reach me at: {handle}" for handle in handles]
    sentences += [f"my login {handle}" for handle in [*handles, "K-99-ZZ"]]
    sentences += [
        "somebody wrote K-99-ZZ",
        "order 2024-118",
        "order 2024-119",
        "order 2024-120",
    ]
    # A common phrase must not become a pattern, although most values that follow it are seeds.
    sentences += (
        [f"of the 10.0.0.{n}" for n in range(20)]
        + ["of the ISO-9001"]
        + ["of the"] * 60
    )
    texts = [
        f"{generate_text(n, 5)} {sentence} {generate_text(n, 5, 'east')}"
        for n, sentence in enumerate(sentences)
    ]
    docs_df = make_documents_df(spark, texts)
    single_round_df = find_personal_data(docs_df, settings=BootstrapConfig(rounds=1))
    assert extract_identifiers(single_round_df, texts) == sorted(handles * 2)
    assert extract_identifiers(find_personal_data(docs_df), texts) == sorted(
        [*handles, "K-99-ZZ"] * 2
    )


def test_high_confidence_pattern_matches_tokens_of_any_format_and_length(spark):
    tokens = [
        "john.smith",
        "4711",
        "k9" * 100,
        "x" * 70 + "1",
        "иван.петров",
        "p@$$w0rd",
        "home",
    ]
    sentences = [f"reach me at p{n}@example.org" for n in range(20)]
    sentences += [f"😀 reach me at: {token}," for token in tokens]
    sentences += ["ask john.smith", "go home", "stay home"]
    texts = [
        f"{generate_text(n, 5)} {sentence} {generate_text(n, 5, 'east')}"
        for n, sentence in enumerate(sentences)
    ]
    docs_df = make_documents_df(spark, texts)
    config = BootstrapConfig(rounds=1)
    pii_df = find_personal_data(docs_df, settings=config)
    assert extract_identifiers(pii_df, texts) == sorted([*tokens, "john.smith"])
    masked_df = mask_personal_data(docs_df.union(docs_df), settings=config).where(
        "doc_id = 20"
    )
    assert (
        collect_sorted_tuples(masked_df.select("text"))
        == [(texts[20].replace(tokens[0], "<IDENTIFIER>"),)] * 2
    )


def test_custom_seeds(spark):
    texts = [f"{generate_text(n, 4)} badge B-100{n}" for n in range(5)] + [
        "room R-1000"
    ]
    seeds_df = make_df(
        spark, [("B-1000",), ("B-1001",), ("B-1002",), (None,)], value="string"
    )
    pii_df = find_personal_data(
        make_documents_df(spark, texts), seeds_df, BootstrapConfig(rounds=1)
    )
    assert extract_identifiers(pii_df, texts) == [f"B-100{n}" for n in range(5)]


def test_masking_handles_edge_case_rows(spark):
    text = "😀 Write a@1.2.3.4.org+1 555 0100 200, or 4111-1111-1111-1111."
    docs_df = make_documents_df(
        spark, [text, text, "a@b.c", "a@b.c b", None, ""], ids=[1, 1, 1, None, 2, 3]
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_sorted_tuples(masked_df.select("doc_id", "text")) == [
        (1, "<EMAIL>"),
        *[(1, "😀 Write <EMAIL><PHONE>, or <CARD>.")] * 2,
        (2, None),
        (3, ""),
        (None, "<EMAIL> b"),
    ]
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_pii_spans_match_reference_on_shared_dataset(spark, data):
    actual = collect_by_id(queries.personal_data_spans(spark, data))
    for doc in pd.read_parquet(f"{data}/documents.parquet").itertuples():
        spans = reference_pii_spans(doc.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_PATTERNS
        ]
        assert actual[doc.doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc.doc_id].spans.startswith(serialized_spans)
