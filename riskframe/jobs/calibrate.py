"""Calibration job. A model trained on rebalanced classes ranks well but overestimates risk."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskframe.jobs.export import predict_as_trained
from riskframe.jobs.feature_table import finalize_features, join_sources
from riskframe.models.calibration import CALIBRATED_COLUMN, Calibration
from riskframe.models.release import load_release
from riskframe.operators.frames import with_columns
from riskframe.operators.repair import apply_repairs
from riskframe.sources.schemas import KEY, LABEL
from riskframe.sources.tables import read_sources, materialize_to_parquet, write_table
from riskframe.sources.versions import new_version

PREDICTIONS = "calibrated_predictions"
PREDICTION_SCHEMA = {
    KEY: "bigint",
    "outcome": "int",
    "score": "double",
    CALIBRATED_COLUMN: "double",
}


def run(
    spark: SparkSession,
    sources: str,
    model: str,
    output: str,
    *,
    multiline: bool = True,
) -> str:
    """Calibrate a release's scores to observed default rates; returns the output folder.

    Reads the raw sources because missing labels have been imputed in the training table.
    """
    release = load_release(spark, model)
    tables = read_sources(spark, sources, multiline=multiline)
    finalized = finalize_features(join_sources(tables, signed_days=True))
    observed_df = with_columns(
        finalized.joined, {"outcome": f"IF({LABEL} IN (0, 1), {LABEL}, NULL)"}
    )
    predictions_df = predict_as_trained(
        apply_repairs(observed_df, finalized.repairs), release
    )
    scored_df = materialize_to_parquet(
        predictions_df.selectExpr(KEY, "outcome", "probability AS score"), "scored"
    )
    calibration = Calibration.fit(scored_df)
    with new_version(spark, output) as folder:
        calibration.save(spark, folder)
        write_table(calibration.apply(scored_df), folder, PREDICTIONS)
    return folder
