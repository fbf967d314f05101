"""Scoring applications and logged requests with the stored model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs import calibrate, export, monitor, new_applications, requests
from riskframe.jobs.feature_table import build_final_table
from riskframe.models.preparation import INPUTS_COLUMN, VALUES_COLUMN
from riskframe.models.release import TREES_TABLE, ModelRelease, load_release
from riskframe.session import run_concurrently
from riskframe.sources.requests import REQUEST_KEY
from riskframe.sources.schemas import KEY, LABEL, conform_to_schema
from riskframe.sources.scratch import new_scratch_dir
from riskframe.sources.tables import read_table
from riskframe.sources.versions import new_version

_AS_TRAINED_SCHEMA = {
    KEY: "bigint",
    LABEL: "int",
    "probability": "double",
    "prediction": "int",
    "n_unseen": "int",
}


def model_inputs(spark: SparkSession, data: str) -> DataFrame:
    """Return the batch scoring inputs per application and feature, before and after scaling."""
    features_df, release = prepare_table_and_release(spark, data, models=())
    prep = release.preparation
    inputs_df = prep.by_feature(
        prep.aligned(features_df),
        feature_value=VALUES_COLUMN,
        model_input=INPUTS_COLUMN,
    )
    is_added = F.col("feature").isin(prep.absent(features_df)).alias("added")
    return inputs_df.select(
        KEY, "feature", "ordinal", is_added, "feature_value", "model_input"
    )


def export_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Export the training table with probabilities and predictions to CSV and read it back."""
    predictions_df = _run_export_job(*prepare_table_and_release(spark, data))
    return conform_to_schema(predictions_df, export.PREDICTION_TABLE).fillna(
        {"credit_term": 0.0}
    )


def export_predictions_as_trained(spark: SparkSession, data: str) -> DataFrame:
    """Export predictions using the same ratios, day counts and category encodings as training."""
    features_df, release = prepare_table_and_release(spark, data, signed_days=True)
    return conform_to_schema(
        _run_export_job(features_df, release, as_trained=True, file_format="parquet"),
        _AS_TRAINED_SCHEMA,
    )


def score_new_applications(spark: SparkSession, data: str) -> DataFrame:
    """Score each applicant in the raw CSV using their latest record and credit history."""
    output_dir = new_applications.run(
        spark, data, data, new_scratch_dir(spark, "predictions")
    )
    predictions_df = export.read_predictions(spark, output_dir)
    return predictions_df.select(KEY, "line_id", "probability", "prediction")


def score_requests_batch(spark: SparkSession, data: str) -> DataFrame:
    """Return one prediction or rejection for each logged request."""
    output_dir = requests.run(spark, data, data, new_scratch_dir(spark, "replay"))
    return requests.read_responses(spark, output_dir).select(
        REQUEST_KEY, "status", *requests.PREDICTION_FIELDS
    )


def calibrate_default_probabilities(spark: SparkSession, data: str) -> DataFrame:
    """Return each application's score and its probability calibrated to observed default rates."""
    output_dir = calibrate.run(spark, data, data, new_scratch_dir(spark, "calibration"))
    return read_table(
        spark, output_dir, calibrate.PREDICTIONS, calibrate.PREDICTION_SCHEMA
    )


def monitor_applicant_drift(spark: SparkSession, data: str) -> DataFrame:
    """Report feature and score distribution drift between new and existing applicants."""
    output_dir = monitor.run(spark, data, data, new_scratch_dir(spark, "drift"))
    return read_table(spark, output_dir, monitor.REPORT, monitor.REPORT_SCHEMA)


def prepare_table_and_release(
    spark: SparkSession,
    data: str,
    models: Sequence[str] = (TREES_TABLE,),
    signed_days: bool = False,
) -> tuple[DataFrame, ModelRelease]:
    """Build the training table and load the stored model release concurrently."""
    build_table = partial(build_final_table, spark, data, signed_days)
    return tuple(
        run_concurrently(
            spark, [build_table, partial(load_release, spark, data, models)]
        )
    )


def _run_export_job(
    features_df: DataFrame, release: ModelRelease, **options
) -> DataFrame:
    spark = features_df.sparkSession
    with new_version(spark, new_scratch_dir(spark, "predictions")) as output_dir:
        export.write_predictions(features_df, release, output_dir, **options)
    return export.read_predictions(spark, output_dir)
