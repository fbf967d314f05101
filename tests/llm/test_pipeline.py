import os

import corpus_pipeline
import pytest

from riskframe.llm.packing import assemble_sequences
from riskframe.llm.tokenizing import load_encoder
from riskframe.sources.scratch import get_shared_dir
from riskframe.sources.tables import materialize_to_parquet
from riskframe.sources.versions import get_current_version, read_report
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_contiguous, reference_chunks
from tests.support import make_df, collect_sorted_tuples

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}


def make_documents_df(spark, rows):
    null_exprs = "string(NULL) AS source", "bigint(NULL) AS n_chars"
    return with_conflicting_columns(
        make_df(spark, rows, **DOCUMENT_SCHEMA).selectExpr("*", *null_exprs)
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, [(1, generate_text(50, 30))], item_id="bigint", text="string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (1, generate_text(1, 200), "north"),
        (1, generate_text(1, 200), "north"),
        (2, f"{generate_text(1, 200)} one more", "north"),
        (3, generate_text(3, 5000, "south"), "south"),
        (4, f"{generate_text(4, 40)} {generate_text(50, 12)}", None),
        # The email address is synthetic.
        (5, f"{generate_text(5, 40)} ann@example.org", None),
        (6, None, "north"),
        (7, "", None),
        (8, "1234 ###", "north"),
        # A text cannot validate its own language label, so each language needs a second example.
        (10, f"{generate_text(3, 5000, 'south')} lo que", "south"),
        (None, generate_text(9, 40), "north"),
    ]
    docs_df = input_df = make_documents_df(spark, rows)
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 10, None],
        [1, 3, 4, 5, None],
        [1, 3, 5, None],
        [1, 3, 5, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df.select("doc_id"))
        ] == expected_ids

    texts = [
        generate_text(1, 200),
        generate_text(3, 5000, "south"),
        f"{generate_text(5, 40)} <EMAIL>",
        generate_text(9, 40),
    ]
    assert collect_sorted_tuples(docs_df.select("doc_id", "text", "n_chars")) == [
        *zip(expected_ids, texts, map(len, texts))
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    expected_chunks = reference_chunks(
        load_encoder("word_bpe_49k.json", 0), expected_ids, texts, 2048
    )
    assert [row[:5] for row in collect_sorted_tuples(packed_df)] == [
        chunk[:5] for chunk in expected_chunks
    ]
    assert_contiguous(packed_df.toPandas(), 2048)


@pytest.mark.parametrize("label", ["en", "own", None])
def test_drops_unknown_languages_regardless_of_label(spark, folder, label):
    rows = [(n, generate_text(n, 60), "en") for n in range(12)]
    # The Japanese text and the gibberish are synthetic.
    unknown_lang_texts = [
        "漢字とかなで書かれた文章です。" * 5,
        "Zx9Qk7Vj+Wp3Yf/Kq8Xz" * 10,
    ] * 2
    rows += [(100 + n, text, label) for n, text in enumerate(unknown_lang_texts)]
    filtered_df = corpus_pipeline.filter_known_languages(
        spark, make_documents_df(spark, rows), folder
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(12))


def test_packed_corpus_includes_token_ids(spark, folder):
    text = generate_text(1, 30)
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, [(1, text, None)]), folder
    )
    (chunk,) = reference_chunks(load_encoder("word_bpe_49k.json", 0), [1], [text], 2048)
    assert [row.ids for row in assemble_sequences(packed_df).collect()] == [chunk[4]]


def test_interrupted_run_resumes_and_cleans_up_intermediate_tables(
    spark, folder, monkeypatch
):
    calls, output_dir = [], f"{folder}/out"

    def filter_documents(spark, docs_df, data_dir):
        calls.append("thin")
        return materialize_to_parquet(docs_df, "unthinned").where("doc_id > 1")

    def fail_once(spark, docs_df, data_dir):
        calls.append("fail_once")
        if calls.count("fail_once") == 1:
            raise InterruptedError
        return docs_df.select("doc_id")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("thin", filter_documents), ("fail_once", fail_once)],
    )
    make_documents_df(spark, [(1, "a", None), (2, "b", None)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, output_dir)
    assert collect_sorted_tuples(corpus_pipeline.run(spark, folder, output_dir)) == [
        (2,)
    ]
    assert calls == ["thin", "fail_once", "fail_once"]
    report = read_report(spark, get_current_version(spark, f"{output_dir}/thin"))
    assert report == {"rows_in": 2, "rows_out": 1}
    scratch_entries = os.listdir(get_shared_dir(spark).removeprefix("file:"))
    assert not any(name.startswith("unthinned") for name in scratch_entries)


def test_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
