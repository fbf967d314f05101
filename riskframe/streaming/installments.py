"""Streaming job that updates each applicant's instalment features as payments arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.cleaning import nullify_invalid_numbers, nans_to_null
from riskframe.operators.features import HISTORY_AGGREGATIONS
from riskframe.operators.frames import with_columns
from riskframe.operators.summaries import Aggregation, aggregate_by_key
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import KEY, SOURCE_SCHEMAS, float_columns
from riskframe.streaming import runs
from riskframe.streaming.runs import TriggerConfig

PAYMENTS_TABLE = "installments_payments"
FEATURE_TABLE_SCHEMA = {
    KEY: "bigint",
    "n_payments": "bigint",
    "install_payment_ratio_mean": "double",
    "install_payment_delay_mean": "double",
}


def start(
    spark: SparkSession, data: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a query that upserts features for applicants with new payments, ignoring duplicates."""
    payments_df = runs.read_stream(
        spark, data, PAYMENTS_TABLE, SOURCE_SCHEMAS[PAYMENTS_TABLE], pace
    )
    payments_df = nans_to_null(payments_df.where(f"{KEY} IS NOT NULL"))
    # State store keys are compared as bytes, so normalize -0.0 to 0.0 first.
    payments_df = with_columns(
        payments_df, {name: f"{name} + 0D" for name in float_columns(payments_df)}
    )
    aggregations = {
        "n_payments": Aggregation("count", KEY),
        **HISTORY_AGGREGATIONS[PAYMENTS_TABLE],
    }
    features_df = aggregate_by_key(
        nullify_invalid_numbers(runs.deduplicate_stream(payments_df)), KEY, aggregations
    )
    writer = runs.build_upsert_writer(features_df, get_feature_table(spark, output))
    return runs.start(spark, writer, output, pace)


def get_feature_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the feature table maintained by ``start``."""
    return KeyedTable(
        spark, f"{output}/installment_features", FEATURE_TABLE_SCHEMA, KEY
    )
