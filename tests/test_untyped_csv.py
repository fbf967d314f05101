"""Tests for cleaning and explaining CSV data without a declared schema."""

import numpy as np
import pytest

from riskframe.jobs import untyped_csv
from riskframe.models.release import load_trees_only, load_release
from riskframe.plans import encoding_sql, explanations
from tests.support import (
    derive_tables,
    read_job_report,
    run_sql,
    collect_sorted_tuples,
    read_output_table,
)
from tests.test_shapley import brute_force_forest_shap

# Synthetic test data.
LINES = """SK_ID_CURR,AMT_CREDIT,Code,Paid.Out
-1,1,1,-4
-1,1.0,1,-4
-1,1,1.0,-4
NA,,null,
2,-5,-1,
2,1e999,-1,
too,short
3,2.5,x,7
"""


@pytest.fixture
def csv_file(tmp_path):
    (tmp_path / "lines.csv").write_text(LINES)
    return str(tmp_path / "lines.csv")


def test_clean_infers_schema_from_header_and_values(spark, csv_file, tmp_path):
    output_dir = untyped_csv.clean(spark, "", f"{tmp_path}/out", csv_files=csv_file)
    assert collect_sorted_tuples(untyped_csv.read_cleaned(spark, output_dir)) == [
        (-1, 1.0, "1", -4, 1),
        (-1, 1.0, "1.0", -4, 3),
        (2, None, "-1", None, 5),
        (2, None, "-1", None, 6),
        (3, 2.5, "x", 7, 8),
    ]
    report = read_job_report(output_dir)
    assert report.pop("types") == {
        "sk_id_curr": "bigint",
        "amt_credit": "double",
        "code": "string",
        "paid.out": "bigint",
    }
    assert report.pop("negatives_nulled") == {"amt_credit": 1}
    assert report == dict(
        rows_in=7, blank_rows=1, repeats_removed=1, rows_out=5, columns_out=4
    )


def test_every_csv_row_has_exact_shap_values(spark, tiny_data):
    release = load_release(spark, tiny_data)
    actual = explanations.explain_untyped_csv(spark, tiny_data).toPandas()
    expected_matrix = run_sql(encoding_sql.EXPLANATION_MATRIX, tiny_data).to_pandas()
    assert (
        len(actual.merge(expected_matrix))
        == len(expected_matrix)
        == (actual.kind != "absent").sum()
    )
    assert not actual.feature_value[actual.kind == "absent"].any()

    pivoted = actual.pivot(index="line_id", columns="feature")
    values, inputs, contributions = (
        pivoted[column][release.preparation.names].values
        for column in ("feature_value", "model_input", "contribution")
    )
    means, stddevs = np.transpose(list(release.preparation.scales.values()))
    np.testing.assert_allclose(inputs, (values - means) / stddevs)
    margins = actual.base_value[0] + contributions.sum(axis=1)
    np.testing.assert_allclose(margins, release.boosted.margins(inputs), atol=1e-9)
    np.testing.assert_allclose(
        contributions[0], brute_force_forest_shap(release.boosted, inputs[0]), atol=1e-9
    )


def test_explain_falls_back_to_input_columns_without_feature_list(
    spark, tiny_data, csv_file, tmp_path
):
    model_dir = derive_tables(tiny_data, tmp_path / "model", model_features=None)
    output_dir = untyped_csv.explain(
        spark, "", model_dir, f"{tmp_path}/out", csv_files=csv_file
    )
    report = read_job_report(output_dir)
    contributions = read_output_table(output_dir, untyped_csv.CONTRIBUTIONS)
    assert report["features_from"] == "the data's columns, unscaled"
    assert (
        contributions.model_input.equals(contributions.feature_value)
        and contributions.line_id.nunique() == 7
    )
    assert len(read_output_table(output_dir, "influential_features")) == 30

    release = load_trees_only(spark, model_dir, ["amt_credit"])
    credit_only_input = np.eye(1, len(release.preparation.names))
    expected_probability = 1 / (
        1 + np.exp(-release.boosted.margins(credit_only_input)[0])
    )
    assert read_output_table(output_dir, "example_explanation").probability[
        0
    ] == pytest.approx(expected_probability)
