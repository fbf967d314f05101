"""Score requests and replay request logs in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import risk_label
from riskframe.functions.sql import case_when, alias_expressions
from riskframe.functions.text import standardize
from riskframe.models.release import ModelRelease, load_release
from riskframe.models.scoring import score
from riskframe.operators.cleaning import nullify_invalid_numbers, get_day_columns
from riskframe.operators.features import AGE_AND_TENURE
from riskframe.operators.frames import with_columns
from riskframe.sources import requests
from riskframe.sources.requests import IS_VALID, REQUEST_KEY, TEXT_COLUMNS
from riskframe.sources.schemas import REQUEST_LOG_SCHEMA, to_ddl
from riskframe.sources.tables import find_table
from riskframe.sources.versions import new_version

RESPONSES = "responses"
ANSWERED = "answered"
REJECTED = "rejected"
PROBABILITY_DECIMALS = 4

PREDICTION_FIELDS = {"prediction": "string", "probability": "double"}
ANSWER_SCHEMA = {REQUEST_KEY: "bigint", "sent_at": "timestamp_ntz", **PREDICTION_FIELDS}
REJECTION_SCHEMA = {**REQUEST_LOG_SCHEMA, "status": "string", "bad_field": "string"}
RESPONSE_SCHEMA = {**REJECTION_SCHEMA, **PREDICTION_FIELDS, "outcome": "string"}


def run(spark: SparkSession, data: str, model: str, output: str) -> str:
    """Write one prediction or rejection per logged request and return the output directory."""
    release = load_release(spark, model)
    responses = build_responses(requests.read_requests(spark, data), release).distinct()
    with new_version(spark, output) as version_dir:
        responses.write.partitionBy("outcome").parquet(f"{version_dir}/{RESPONSES}")
    return version_dir


def build_responses(deliveries: DataFrame, release: ModelRelease) -> DataFrame:
    """Return one response per delivery: a prediction, or the request body and rejection reason.

    Numeric request fields are scored without cleaning. All other features default to 0.
    """
    validated = requests.validate_deliveries(deliveries).drop(*TEXT_COLUMNS)
    scored = score(release.preparation.aligned(validated), release.model)
    outcome = {"outcome": case_when({IS_VALID: ANSWERED}, REJECTED)}
    prediction = _prediction_columns(f"IF({IS_VALID}, probability, NULL)")
    return scored.selectExpr(
        *REJECTION_SCHEMA, *alias_expressions(prediction | outcome)
    )


def score_requests_as_trained(valid_df: DataFrame, release: ModelRelease) -> DataFrame:
    """Score distinct valid requests, applying the training preprocessing to all eight fields."""
    cleaned = nullify_invalid_numbers(valid_df, signed=get_day_columns(valid_df))
    features = with_columns(
        cleaned, AGE_AND_TENURE | {n: standardize(n) for n in TEXT_COLUMNS}
    )
    scored = score(release.preparation.as_trained(features, REQUEST_KEY), release.model)
    return scored.selectExpr(
        REQUEST_KEY, "sent_at", *alias_expressions(_prediction_columns("probability"))
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses table, which is partitioned by ``outcome``."""
    return spark.read.schema(to_ddl(RESPONSE_SCHEMA)).parquet(
        find_table(spark, path, RESPONSES)
    )


def _prediction_columns(probability: str) -> dict[str, str]:
    return {
        "prediction": risk_label(probability),
        "probability": f"round({probability}, {PROBABILITY_DECIMALS})",
    }
