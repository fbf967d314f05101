import zlib
from itertools import combinations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries
from riskframe.llm.kernels.two_fit import best_two_fit
from riskframe.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from riskframe.llm.tokenizing import load_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tests.support import collect_sorted_tuples


def assert_contiguous(packed_pdf, capacity):
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (packed_pdf.offset == end_offsets - packed_pdf.length).all() and (
        end_offsets <= capacity
    ).all()


def reference_chunks(encoder, doc_ids, texts, capacity):
    return [
        (doc_id, start // capacity, start, len(chunk), as_bytes(chunk))
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(encoder, texts))
        for start in range(0, len(token_ids), capacity)
        for chunk in [token_ids[start : start + capacity]]
    ]


def test_best_two_fit_uses_fewer_bins_than_greedy():
    assert list(best_two_fit([4, 4, 3, 3, 3, 3], 10)) == [[0, 2, 3], [1, 4, 5]]
    with pytest.raises(ValueError, match="exceeds"):
        list(best_two_fit([3, 11], 10))


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_bin_fill_matches_brute_force_pair_search(lengths):
    remaining = set(range(len(lengths)))
    for bin_items in best_two_fit(lengths, 30):
        greedy, skipped = [], []
        for length in sorted((lengths[item] for item in remaining), reverse=True):
            (greedy if sum(greedy) + length <= 30 else skipped).append(length)
        swap_fills = [
            sum(greedy[:-1]) + a + b
            for a, b in combinations(skipped, 2)
            if len(greedy) > 1
        ]
        best_fill = max(fill for fill in [sum(greedy), *swap_fills] if fill <= 30)
        assert sum(lengths[item] for item in bin_items) == best_fill
        for item in bin_items:
            remaining.remove(item)
    assert not remaining


def test_packs_edge_case_rows_across_shards(spark):
    encoder = load_encoder("word_bpe_49k.json", end_id=0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 127,
        "a " * 128,
        *(generate_text(n, n) for n in range(80)),
        "x",
        "x",
        "y",
    ]
    doc_ids = [*range(90), 90, 90, None]
    chunks_df = chunk_documents(make_documents_df(spark, texts, doc_ids), encoder, 128)
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "-1 AS offset"), 128, shard_pieces=150
    )
    packed_pdf = packed_df.toPandas()
    expected = reference_chunks(encoder, doc_ids, texts, 128)
    assert collect_sorted_tuples(packed_df.select(chunks_df.columns)) == expected
    assert_contiguous(packed_pdf, 128)
    assert packed_pdf.sequence_id.nunique() <= 1.03 * packed_pdf.length.sum() / 128

    expected_sequences = (
        packed_pdf.sort_values("offset").groupby("sequence_id").ids.agg(b"".join)
    )
    assert collect_sorted_tuples(
        assemble_sequences(packed_df).select("sequence_id", "ids")
    ) == list(expected_sequences.items())


def test_handles_empty_input(spark):
    assert queries.build_packing_plan(make_documents_df(spark, [])).collect() == []


def test_packing_plan_on_shared_dataset(spark, data):
    docs_pdf = pd.read_parquet(f"{data}/documents.parquet").sort_values("doc_id")
    expected = reference_chunks(
        load_encoder("word_bpe_49k.json", 0), docs_pdf.doc_id, docs_pdf.text, 2048
    )
    packed_df = queries.packed_pieces(spark, data)
    assert [row[:5] for row in collect_sorted_tuples(packed_df)] == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    assert_contiguous(packed_pdf := packed_df.toPandas(), 2048)
    assert packed_pdf.sequence_id.nunique() <= 1.01 * packed_pdf.length.sum() / 2048
    repartitioned_df = queries.read(spark, data, "documents").repartition(5)
    assert collect_sorted_tuples(
        queries.build_packing_plan(repartitioned_df)
    ) == collect_sorted_tuples(packed_df)
