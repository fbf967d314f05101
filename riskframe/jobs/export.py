"""Batch scoring job that writes a probability and a predicted label for every application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.functions.sql import quote_identifier
from riskframe.models.release import ModelRelease, load_release
from riskframe.models.scoring import score
from riskframe.operators.metrics import evaluate_scorers
from riskframe.session import run_concurrently
from riskframe.sources.schemas import (
    CATEGORICAL_COLUMNS,
    FINAL_TABLE_SCHEMA,
    KEY,
    LABEL,
)
from riskframe.sources.tables import (
    filter_labelled,
    read_final_table,
    read_table,
    materialize_to_parquet,
    write_table,
)
from riskframe.sources.versions import new_version, write_report

PREDICTIONS = "prediction_results"
DECISION_SCHEMA = {"prediction": "int", "probability": "double"}
PREDICTION_TABLE = {**FINAL_TABLE_SCHEMA, "credit_term": "double", **DECISION_SCHEMA}


def run(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    *,
    as_trained: bool = False,
    file_format: str = "csv",
) -> str:
    """Score the written ``application_final`` with a release; returns the output folder."""
    release = load_release(spark, model)
    table = read_final_table(spark, data, release.preparation.column_types)
    with new_version(spark, output) as folder:
        write_predictions(
            table, release, folder, as_trained=as_trained, file_format=file_format
        )
    return folder


def write_predictions(
    table: DataFrame,
    release: ModelRelease,
    folder: str,
    *,
    as_trained: bool = False,
    file_format: str = "csv",
) -> None:
    """Write ``prediction_results`` and a report, with metrics if labels are available."""
    scored_df = materialize_to_parquet(
        (predict_as_trained if as_trained else predict)(table, release), "scored"
    )
    _, metric_rows = run_concurrently(
        table.sparkSession,
        [
            lambda: write_table(scored_df, folder, PREDICTIONS, file_format),
            lambda: evaluate(scored_df).collect() if LABEL in table.columns else None,
        ],
    )
    report = (
        {}
        if as_trained
        else {"features_added_as_zero": release.preparation.absent(table)}
    )
    if metric_rows:
        report["evaluation"] = metric_rows[0].asDict()
    write_report(table.sparkSession, folder, report)


def predict(table: DataFrame, release: ModelRelease) -> DataFrame:
    """Score the table as is, appending missing feature columns as 0 and the prediction columns."""
    zero_fill_exprs = [
        f"0D AS {quote_identifier(name)}" for name in release.preparation.absent(table)
    ]
    scored_df = score(release.preparation.aligned(table), release.model)
    return scored_df.selectExpr(
        *map(quote_identifier, table.columns), *zero_fill_exprs, *DECISION_SCHEMA
    )


def predict_as_trained(
    table: DataFrame, release: ModelRelease, key: str = KEY
) -> DataFrame:
    """Return non-feature columns and predictions, using the ratios and encodings from training.

    ``n_unseen`` counts each row's categorical values that were not seen during training.
    """
    passthrough_columns = [
        quote_identifier(name)
        for name in table.columns
        if name not in release.preparation.names
    ]
    scored_df = score(release.preparation.as_trained(table, key), release.model)
    return scored_df.selectExpr(
        *passthrough_columns, "probability", "prediction", "n_unseen"
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return one row with confusion matrix counts, accuracy and ROC-AUC over the labelled rows."""
    metrics_df = evaluate_scorers(
        filter_labelled(scored_df), {"probability": DEFAULT_THRESHOLD}
    )
    return metrics_df.select("n_rows", "tp", "fp", "fn", "tn", "accuracy", "roc_auc")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``prediction_results`` table written by a scoring job."""
    schema = {**PREDICTION_TABLE, "n_unseen": "int", "line_id": "bigint"}
    optional_columns = set(schema) - {KEY, *DECISION_SCHEMA}
    return read_table(
        spark, path, PREDICTIONS, schema, optional_columns, verbatim=CATEGORICAL_COLUMNS
    )
