"""Score new applications from raw CSV lines, joined with their credit histories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.jobs.export import PREDICTIONS, predict_as_trained
from riskframe.jobs.feature_table import join_sources
from riskframe.models.release import load_release
from riskframe.operators.features import HISTORY_AGGREGATIONS
from riskframe.operators.prefilter import apply_bloom_filter
from riskframe.sources.csv_lines import parse_and_quarantine, read_application_lines
from riskframe.sources.schemas import APPLICATIONS_TABLE, KEY, NEW_APPLICATION_SCHEMA
from riskframe.sources.tables import read_sources, write_table
from riskframe.sources.versions import new_version


def run(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    *,
    csv_files: str | None = None,
    file_format: str = "parquet",
    multiline: bool = True,
) -> str:
    """Score each applicant and quarantine malformed lines; returns the output folder.

    Reads ``csv_files`` if given, otherwise the ``application_csv`` table. No imputation or outlier
    capping is applied, so each score is independent of the other applications in the batch.
    """
    release = load_release(spark, model)
    histories = read_sources(spark, data, HISTORY_AGGREGATIONS, multiline)
    lines_df = read_application_lines(spark, data, csv_files)
    with new_version(spark, output) as folder:
        joined_df = join_histories(
            parse_and_quarantine(lines_df, NEW_APPLICATION_SCHEMA, folder), histories
        )
        write_table(
            predict_as_trained(joined_df, release), folder, PREDICTIONS, file_format
        )
    return folder


def join_histories(
    applications_df: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Build each applicant's features, prefiltering histories with a Bloom filter on the key."""
    filtered_histories = {
        name: apply_bloom_filter(df, applications_df, [KEY])
        for name, df in histories.items()
    }
    tables = {
        APPLICATIONS_TABLE: get_latest_records(applications_df),
        **filtered_histories,
    }
    return join_sources(tables, signed_days=True, keep=["line_id"])


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record per applicant. Tasks also drop older records before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(KEY).orderBy(F.desc("line_id")))
    return (
        df.where(F.isnotnull(KEY))
        .withColumn("_age", row_number)
        .where("_age = 1")
        .drop("_age")
    )
