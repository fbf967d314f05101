"""Monitoring job that measures drift between new applicants and the training population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.feature_table import join_sources
from riskframe.jobs.new_applications import get_latest_records
from riskframe.models.release import load_release
from riskframe.models.scoring import score
from riskframe.operators.drift import compute_decile_edges, compute_psi
from riskframe.operators.frames import with_columns
from riskframe.sources.csv_lines import (
    get_valid_records,
    parse_lines,
    read_application_lines,
)
from riskframe.sources.schemas import (
    APPLICATIONS_TABLE,
    KEY,
    NEW_APPLICATION_SCHEMA,
    conform_to_schema,
    string_columns,
)
from riskframe.sources.tables import (
    read_sources,
    create_small_df,
    materialize_to_parquet,
    write_tables,
)
from riskframe.sources.versions import new_version

REPORT = "drift_report"
REPORT_SCHEMA = {
    "feature": "string",
    "bin": "int",
    "n_known": "bigint",
    "n_new": "bigint",
    "stability_index": "double",
}
BIN_EDGES = "drift_cuts"
BIN_EDGES_SCHEMA = {"feature": "string", "cuts": "array<double>"}


def run(
    spark: SparkSession,
    sources: str,
    model: str,
    output: str,
    *,
    csv_files: str | None = None,
    multiline: bool = True,
) -> str:
    """Measure feature and score drift for new applicants; returns the output folder.

    Both populations are preprocessed and scored like new applications. Numeric columns are binned
    by the baseline population's deciles, and categorical columns by their stored categories.
    """
    release = load_release(spark, model)
    preprocessor = release.preparation
    applicants_df = materialize_to_parquet(
        _load_combined_populations(spark, sources, csv_files, multiline), "applicants"
    )
    monitored_schema = dict.fromkeys([*preprocessor.names, "probability"], "double")
    scored_df = score(
        preprocessor.as_trained(applicants_df, "applicant"), release.model
    )
    monitored_df = materialize_to_parquet(
        conform_to_schema(scored_df, {"is_new": "boolean", **monitored_schema}),
        "monitored",
    )
    categorical_columns = [
        name for name in string_columns(applicants_df) if name in monitored_schema
    ]
    numeric_columns = [
        name for name in monitored_schema if name not in categorical_columns
    ]
    bin_edges = compute_decile_edges(monitored_df.where("NOT is_new"), numeric_columns)
    with new_version(spark, output) as folder:
        report_df = compute_psi(monitored_df, "is_new", bin_edges, categorical_columns)
        write_tables(
            folder,
            {
                REPORT: report_df,
                BIN_EDGES: create_small_df(spark, bin_edges.items(), BIN_EDGES_SCHEMA),
            },
        )
    return folder


def _load_combined_populations(
    spark: SparkSession, sources: str, csv_files: str | None, multiline: bool
) -> DataFrame:
    """Union baseline and new applicants so the history tables are aggregated only once."""
    tables = read_sources(spark, sources, multiline=multiline)
    lines_df = read_application_lines(spark, sources, csv_files)
    new_df = get_latest_records(
        get_valid_records(parse_lines(lines_df, NEW_APPLICATION_SCHEMA))
    )
    baseline_df = tables[APPLICATIONS_TABLE].selectExpr(
        *NEW_APPLICATION_SCHEMA, "false AS is_new"
    )
    tables[APPLICATIONS_TABLE] = baseline_df.union(
        new_df.selectExpr(*NEW_APPLICATION_SCHEMA, "true AS is_new")
    )
    joined_df = join_sources(tables, signed_days=True, keep=["is_new"])
    # Use a composite key, since an applicant may appear in both populations.
    return with_columns(joined_df, {"applicant": f"struct({KEY}, is_new)"})
