import json
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import queries
from riskframe.llm.kernels import simple8b, tokens
from riskframe.llm.token_files import read_token_range, read_tokens, write_tokens
from riskframe.llm.tokenizing import load_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_tuples


def reference_token_ids(encoder, texts):
    """Encode each full text directly with the underlying tokenizer and append the end token."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_reference(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100_000)
    rng = random.Random(0)
    encoder = load_encoder(name, end_id=2)
    fragments = [
        *"  \n\n\t\r.,!:'sté1Σİ漢😀\u0301\x85\xa0\u2028\u3000\u1680\x1f\x7f\x00",
        "'ll",
        "Word",
    ]
    fragments += ["<|endoftext|>", "##", "-"]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)
        ]
        texts += EDGE_CASE_TEXTS
        ids = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert ids.to_lists().to_pylist() == reference_token_ids(encoder, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_path_characters_match_reference(name):
    encoder = load_encoder(name, end_id=2)
    texts = [f"{c} {c}a a{c}{c}, e{c}" for c in map(chr, range(0x20, 0x530))]
    assert encoder.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == reference_token_ids(encoder, texts)


def test_context_dependent_tokenizer_encodes_full_texts():
    definition = json.loads(load_encoder("byte_bpe_50k.json", end_id=2).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokens.Encoder(json.dumps(definition), 2)
    texts = ["One, two.\nThree", None]
    assert encoder.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == reference_token_ids(encoder, texts)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=12),
    st.randoms(),
)
def test_simple8b_round_trip_and_range_decode(runs, rng):
    values = [rng.choice([2**bits - 1, rng.getrandbits(bits)]) for bits, _ in runs]
    values = np.repeat(np.array(values, np.uint64), [count for _, count in runs])
    encoded = simple8b.encode(values)
    assert simple8b.decode(encoded).tolist() == values.tolist()
    start, end = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert simple8b.decode(encoded, start, end).tolist() == values[start:end].tolist()


def test_simple8b_word_layout():
    encoded = simple8b.encode(
        np.array([0] * 240 + [1, 2, 3, 32767, 32768, 5, 6, 2**60], np.uint64)
    )
    assert encoded.words.tolist() == [
        0,
        12 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | 6 << 40 | 5 << 20 | 32768,
        2**64 - 1,
    ]
    assert (encoded.block_offsets.tolist(), encoded.escapes.tolist()) == (
        [0, 4],
        [2**60],
    )


def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path, uncoalesced):
    encoder = load_encoder("byte_bpe_50k.json", end_id=2)
    output_dir = str(tmp_path / "tokens")
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [
        (10, "Longer than a segment. " * 100_000),
        *((n, generate_text(n, n)) for n in range(11, 70)),
    ]
    ids, texts = zip(*random.Random(0).sample(rows, len(rows)))
    write_tokens(make_documents_df(spark, texts, ids), encoder, output_dir)

    expected, stream = [], []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(encoder, [text for _, text in rows])
    ):
        expected.append((doc_id, len(stream), len(token_ids), as_bytes(token_ids)))
        stream += token_ids
    assert (
        sorted(map(tuple, read_tokens(spark, output_dir).collect()), key=lambda r: r[1])
        == expected
    )
    for start, end in [(3, 9), (5000, len(stream) - 7), (len(stream), len(stream) + 5)]:
        segments = collect_sorted_tuples(
            read_token_range(spark, output_dir, start, end)
        )
        assert b"".join(ids for _, ids in segments) == as_bytes(stream[start:end])


def test_handles_empty_input(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []),
        load_encoder("byte_bpe_50k.json", 2),
        f"{tmp_path}/tokens",
    )
    assert read_tokens(spark, f"{tmp_path}/tokens").collect() == []


def test_token_file_round_trip_on_shared_dataset(spark, tiny_data):
    docs_pdf = pd.read_parquet(f"{tiny_data}/documents.parquet").sort_values("doc_id")
    ids = reference_token_ids(
        load_encoder("byte_bpe_50k.json", end_id=2), docs_pdf.text
    )
    lengths = np.array(list(map(len, ids)))
    expected = zip(
        docs_pdf.doc_id,
        lengths.cumsum() - lengths,
        lengths,
        map(zlib.crc32, map(as_bytes, ids)),
    )
    assert collect_sorted_tuples(
        queries.token_file_round_trip(spark, tiny_data)
    ) == list(expected)
