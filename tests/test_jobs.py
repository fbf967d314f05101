"""End-to-end tests for the feature, scoring and explanation jobs."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskframe import cli
from riskframe.jobs import explain, export, feature_table, new_applications, requests
from riskframe.plans import (
    encoding,
    explanations,
    features,
    features_sql,
    intake_sql,
    quality,
    quality_sql,
    scoring_sql,
)
from riskframe.sources.schemas import (
    FINAL_TABLE_SCHEMA,
    SOURCE_SCHEMAS,
    conform_to_schema,
)
from riskframe.sources.tables import read_final_table
from riskframe.streaming.runs import TriggerConfig
from tests.odd_tables import write_empty_tables
from tests.support import (
    assert_matches_sql,
    derive_tables,
    read_job_report,
    run_sql,
    read_output_table,
)

DAY_FEATURES = [
    "age_years",
    "years_employed",
    "prev_days_decision_mean",
    "install_payment_delay_mean",
]


@pytest.fixture(scope="module")
def built(spark, tiny_data, tmp_path_factory):
    """Run the feature job on CSV sources with uppercase headers and return its output directory."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for name in SOURCE_SCHEMAS:
        source_pdf = pd.read_parquet(f"{tiny_data}/{name}.parquet").rename(
            columns=str.upper
        )
        source_pdf.to_csv(raw_dir / f"{name}.csv", index=False)
    return feature_table.run(
        spark, str(raw_dir), str(tmp_path_factory.mktemp("features"))
    )


def write_final_table(tiny_data, output_dir, columns):
    table = run_sql(features_sql.APPLICATION_FINAL, tiny_data).select(columns)
    pq.write_table(table, output_dir / "application_final.parquet")
    return str(output_dir)


def test_csv_sources_produce_final_table_without_sparse_columns(
    spark, tiny_data, built
):
    final_df = read_final_table(spark, built)
    assert final_df.columns == [
        name for name in FINAL_TABLE_SCHEMA if name not in DAY_FEATURES
    ]
    assert_matches_sql(
        conform_to_schema(final_df, FINAL_TABLE_SCHEMA),
        features_sql.APPLICATION_FINAL,
        tiny_data,
    )


def test_feature_job_reports_cleaning_metrics(tiny_data, built):
    report = read_job_report(built)
    assert report["dropped_columns"] == DAY_FEATURES
    feature_stats = run_sql(features_sql.FINAL_TABLE_REPORT, tiny_data).to_pylist()
    assert report["capped_values"] == {
        s["feature"]: s["n_capped"] for s in feature_stats if s["n_capped"]
    }
    for source_stats in run_sql(quality_sql.CLEANING_REPORT, tiny_data).to_pylist():
        actual = report["sources"][source_stats["table_name"]]
        assert actual["repeats_removed"] == source_stats["repeats_removed"]
    for column_stats in run_sql(
        quality_sql.INVALID_VALUES_REPORT, tiny_data
    ).to_pylist():
        nulled_counts = report["sources"][column_stats["table_name"]][
            "negatives_nulled"
        ]
        assert (
            nulled_counts.get(column_stats["column_name"], 0)
            == column_stats["n_blanked"] - column_stats["n_infinite"]
        )


@pytest.mark.parametrize(
    ("bureau", "error"),
    [
        (None, "no table bureau"),
        (lambda t: t.drop_columns("credit_active"), "credit_active"),
    ],
)
def test_feature_job_fails_on_invalid_source_before_writing(
    spark, tiny_data, tmp_path, bureau, error
):
    source_dir = derive_tables(tiny_data, tmp_path / "in", bureau=bureau)
    with pytest.raises((FileNotFoundError, ValueError), match=error):
        feature_table.run(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_approximate_quantiles_are_reported_and_applied(spark, data, tmp_path):
    output_dir = feature_table.run(
        spark, data, str(tmp_path), exact=False, file_format="parquet"
    )
    joined_pdf = (
        run_sql(features_sql.JOINED_FEATURES, data).to_pandas().set_index("sk_id_curr")
    )
    final_pdf = (
        read_output_table(output_dir, "application_final")
        .set_index("sk_id_curr")
        .loc[joined_pdf.index]
    )
    for name, quantiles in read_job_report(output_dir)["quantiles"].items():
        imputed = joined_pdf[name].fillna(quantiles["median"])
        iqr_margin = 1.5 * (quantiles["q3"] - quantiles["q1"])
        np.testing.assert_allclose(
            final_pdf[name],
            imputed.clip(quantiles["q1"] - iqr_margin, quantiles["q3"] + iqr_margin),
        )
        for values, p, estimate in zip(
            (imputed, joined_pdf[name].dropna(), imputed),
            (0.25, 0.5, 0.75),
            quantiles.values(),
        ):
            assert (values < estimate - 1e-9).sum() <= (p + 0.001) * len(values) + 1
            assert (values <= estimate + 1e-9).sum() >= (p - 0.001) * len(values) - 1


def test_cli_exports_predictions(spark, tiny_data, built, tmp_path, capsys):
    cli.main(["export", os.path.dirname(built), tiny_data, str(tmp_path)])
    output_dir = capsys.readouterr().out.strip()
    exported_df = conform_to_schema(
        export.read_predictions(spark, str(tmp_path)), export.PREDICTION_TABLE
    )
    assert_matches_sql(exported_df, scoring_sql.EXPORTED_PREDICTIONS, tiny_data)
    assert os.path.isdir(f"{output_dir}/prediction_results.csv")
    report = read_job_report(output_dir)
    assert report["features_added_as_zero"] == [*DAY_FEATURES, "credit_term"]
    assert report["evaluation"]["n_rows"] == exported_df.count()


def test_cli_flags_override_job_defaults():
    parse_args = cli.build_parser().parse_args
    assert vars(
        parse_args(["build-features", "a", "b", "--approximate", "--signed-days"])
    ) == {
        "job": feature_table.run,
        "sources": "a",
        "output": "b",
        "exact": False,
        "signed_days": True,
    }
    assert parse_args(
        ["stream-answers", "a", "b", "c", "--every", "1 minute"]
    ).pace == TriggerConfig("1 minute")


def test_export_skips_evaluation_without_labels(spark, tiny_data, tmp_path):
    unlabeled_dir = write_final_table(tiny_data, tmp_path, ["sk_id_curr", "amt_credit"])
    output_dir = export.run(
        spark, unlabeled_dir, tiny_data, str(tmp_path / "out"), file_format="parquet"
    )
    assert "evaluation" not in read_job_report(output_dir)
    assert (
        read_output_table(output_dir, "prediction_results")
        .probability.between(0, 1)
        .all()
    )


def test_extra_csv_feature_is_read_as_numeric(spark, tiny_data, tmp_path):
    (tmp_path / "application_final.csv").write_text(
        "SK_ID_CURR,CREDIT_TERM\n1,0.25\n2,0.125\n"
    )
    output_dir = explain.run(spark, str(tmp_path), tiny_data, str(tmp_path / "out"))
    credit_terms = read_output_table(output_dir, "sample_contributions").query(
        "feature == 'credit_term'"
    )
    assert dict(zip(credit_terms.sk_id_curr, credit_terms.feature_value)) == {
        1: 0.25,
        2: 0.125,
    }


@pytest.mark.parametrize(
    "changes", [{}, {"model_trees": None}], ids=["trees", "no trees"]
)
def test_explain_job_writes_all_output_tables(
    spark, tiny_data, built, tmp_path, changes
):
    model_dir = derive_tables(tiny_data, tmp_path / "model", **changes)
    output_dir = explain.run(
        spark, built, model_dir, str(tmp_path / "out"), sample_size=50
    )
    assert read_job_report(output_dir)["exact"] == (not changes)
    assert read_job_report(output_dir)["explained_model"] == (
        "model_logistic" if changes else "model_trees"
    )

    sample = read_output_table(output_dir, "sample_contributions")
    assert sample.sk_id_curr.nunique() == 50
    ranking = read_output_table(output_dir, "influential_features").sort_values(
        "importance_rank"
    )
    importances = sample.contribution.abs().groupby(sample.feature).mean()
    np.testing.assert_allclose(ranking.mean_abs_contribution, importances.nlargest(30))
    example = read_output_table(output_dir, "example_explanation")
    assert set(example.sk_id_curr) == {sample.sk_id_curr.min()}
    total = example.base_value[0] + example.contribution.sum()
    assert example.probability[0] == pytest.approx(
        total if changes else 1 / (1 + np.exp(-total))
    )


@pytest.mark.parametrize("damage", ["empty", "corrupt"])
def test_unreadable_trees_fall_back_to_sampled_attributions(
    spark, tiny_data, tmp_path, damage
):
    data_dir = derive_tables(tiny_data, tmp_path, model_trees=lambda trees: trees[:0])
    if damage == "corrupt":
        # Simulate a corrupt file with bytes that are not valid Parquet.
        (tmp_path / "model_trees.parquet").write_bytes(b"cut off halfway through")
    by_applicant = (
        explanations.explain_model(spark, data_dir).toPandas().groupby("sk_id_curr")
    )
    probabilities = by_applicant.base_value.first() + by_applicant.contribution.sum()
    assert (
        len(probabilities) > 100
        and probabilities.between(0, 1).all()
        and probabilities.nunique() > 100
    )


def test_explain_raises_when_all_models_are_missing(spark, tiny_data, tmp_path):
    data_dir = derive_tables(tiny_data, tmp_path, model_trees=None, model_logistic=None)
    with pytest.raises(FileNotFoundError, match="no table model_"):
        explanations.explain_model(spark, data_dir)


def test_explain_raises_when_input_has_no_model_features(spark, tiny_data, tmp_path):
    no_features_dir = write_final_table(tiny_data, tmp_path, ["sk_id_curr", "target"])
    with pytest.raises(ValueError, match="is a feature of the model"):
        explain.run(spark, no_features_dir, tiny_data, str(tmp_path / "out"))

    def keep_credit_card_features(table):
        return table.filter(pc.starts_with(table["feature"], "cc_"))

    mismatched_dir = derive_tables(
        tiny_data, tmp_path / "other", model_features=keep_credit_card_features
    )
    with pytest.raises(ValueError, match="is a feature of the model"):
        encoding.prepare_explanation_matrix(spark, mismatched_dir)


def test_every_new_application_line_is_parsed_or_quarantined(spark, data, tmp_path):
    output_dir = new_applications.run(spark, data, data, str(tmp_path))
    lines = read_output_table(data, "application_csv")
    record_line_ids = lines.line_id[
        (lines.line_text != "") & ~lines.line_text.str.startswith("SK_ID_CURR")
    ]
    valid_line_ids = run_sql(intake_sql.TYPED_CSV_RECORDS, data)["line_id"].to_pylist()
    assert sorted(
        [*valid_line_ids, *read_output_table(output_dir, "rejected_lines").line_id]
    ) == sorted(record_line_ids)


def test_replay_quarantines_rejected_requests_with_original_bodies(
    spark, tiny_data, tmp_path
):
    output_dir = requests.run(spark, tiny_data, tiny_data, str(tmp_path))
    rejected_pdf = pd.read_parquet(
        f"{output_dir}/responses/outcome=rejected"
    ).set_index("request_id")
    requests_pdf = (
        read_output_table(tiny_data, "api_requests")
        .drop_duplicates()
        .set_index("request_id")
    )
    assert "ok" not in set(rejected_pdf.status)
    assert rejected_pdf.body.equals(requests_pdf.body[rejected_pdf.index])
    assert len(pd.read_parquet(f"{output_dir}/responses/outcome=answered")) == len(
        requests_pdf
    ) - len(rejected_pdf)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.build_application_final, features_sql.APPLICATION_FINAL),
        (quality.cleaning_report, quality_sql.CLEANING_REPORT),
        (quality.amount_quartiles, quality_sql.AMOUNT_QUARTILES),
    ],
    ids=["final table", "cleaning report", "quartiles"],
)
def test_empty_sources(spark, tiny_data, tmp_path, query, sql):
    source_dir = write_empty_tables(tiny_data, tmp_path)
    assert_matches_sql(query(spark, source_dir), sql, source_dir)


def test_missing_target_is_imputed_with_valid_class_label(spark, tiny_data, tmp_path):
    def make_balanced_targets(table):
        rows = [
            {"sk_id_curr": key, "target": target}
            for key, target in enumerate([0, 1, None])
        ]
        return pa.Table.from_pylist(rows, table.schema)

    source_dir = derive_tables(
        tiny_data, tmp_path, application_train=make_balanced_targets
    )
    final_df = features.build_application_final_approx(spark, source_dir)
    assert dict(final_df.select("sk_id_curr", "target").collect()) == {0: 0, 1: 1, 2: 0}
