import random

import pandas as pd
import pyarrow as pa
import pytest

from riskframe.llm import quality, queries
from riskframe.llm.kernels.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import pairwise_auc


def test_statistics_match_hand_computed_values():
    columns = text_statistics(pa.array([None, "Go go é1.\n##\nGo go é1.", ""]))
    expected = {
        "n_words": 7,
        "bytes_per_word": 18 / 7,
        "words_per_line": 7 / 3,
        "repeated_word_share": 4 / 7,
        "top_word_share": 4 / 7,
        "stutter_share": 2 / 7,
        "repeated_trigram_share": 1 / 5,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
        "capital_share": 2 / 22,
        "digit_share": 2 / 22,
        "punctuation_share": 2 / 22,
        "symbol_share": 2 / 22,
    }
    assert {
        name: column[1] for name, column in zip(STATISTIC_NAMES, columns)
    } == pytest.approx(expected)
    assert not any(column[0] or column[2] for column in columns)


def test_converts_tree_paths_to_rules_with_tightest_bounds():
    tree = """Model of depth 2
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 0.0"""
    assert [rule.sql() for rule in quality.tree_paths(tree)] == [
        "n_words <= 9.5D",
        "n_words <= 0.0001D",
        "n_words <= 9.5D AND n_words > 0.0001D",
        "n_words > 9.5D",
    ]


def test_sparse_rule_model_classifies_held_out_rows(spark):
    # Synthetic low-quality text: all caps, symbol noise, and a single repeated word.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: "buy " * 60,
    ]
    rng = random.Random(0)
    texts = [generate_text(n, rng.randint(30, 90)) for n in range(600)]
    texts = [
        text if n % 2 else rng.choice(corruptions)(text) for n, text in enumerate(texts)
    ]
    labeled_df = quality.compute_statistics(make_documents_df(spark, texts)).selectExpr(
        "*", "doc_id % 2 AS label"
    )
    model = quality.fit_rules(labeled_df.where("doc_id < 400"), max_fit_rows=300)
    scored_df = labeled_df.where("doc_id >= 400").withColumn("score", model.score())
    assert scored_df.where("int(score >= 0.7) != label").count() <= 2
    assert 0 < len(model.weights) < 40


@pytest.mark.parametrize(
    ("label", "score"), [("int(NULL)", 0.5), ("1", 17 / 18), ("7", 0.5)]
)
def test_falls_back_to_smoothed_prior_without_both_classes(spark, label, score):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(7)] * 2)
    labeled_df = quality.compute_statistics(docs_df).selectExpr(
        "*", f"{label} AS label"
    )
    scores = labeled_df.select(quality.fit_rules(labeled_df).score()).collect()
    assert [value for (value,) in scores] == pytest.approx([score] * 16)


def test_handles_empty_input(spark):
    labeled_df = quality.compute_statistics(make_documents_df(spark, [])).selectExpr(
        "*", "1 AS label"
    )
    assert labeled_df.select(quality.fit_rules(labeled_df).score()).collect() == []


def test_held_out_accuracy_on_shared_dataset(spark, data):
    scores_pdf = queries.quality_scores(spark, data).toPandas()
    assert len(scores_pdf) == len(pd.read_parquet(f"{data}/documents.parquet"))
    assert (
        scores_pdf.score.between(0, 1).all()
        and scores_pdf.predicted.eq(scores_pdf.score >= 0.7).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.93
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) >= 0.9
