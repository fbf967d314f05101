"""Queries that run the streaming jobs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.requests import ANSWERED, ANSWER_SCHEMA, read_responses
from riskframe.sources.scratch import new_scratch_dir
from riskframe.streaming import installments, requests


def score_requests_stream(spark: SparkSession, data: str) -> DataFrame:
    """Return a risk label and probability for each valid request, including redeliveries."""
    output_dir = new_scratch_dir(spark, "answers")
    requests.start_scoring_stream(spark, data, data, output_dir).awaitTermination()
    return (
        read_responses(spark, output_dir)
        .where(F.col("outcome") == ANSWERED)
        .select(*ANSWER_SCHEMA)
    )


def request_decisions_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Upsert one decision per valid request, preprocessing all fields as in training."""
    output_dir = new_scratch_dir(spark, "decisions")
    requests.start_decisions_stream(spark, data, data, output_dir).awaitTermination()
    return requests.get_decisions_table(spark, output_dir).read()


def request_outcomes_stream(spark: SparkSession, data: str) -> DataFrame:
    """Count rejected, high-risk and low-risk requests per hour for a dashboard."""
    output_dir = new_scratch_dir(spark, "outcomes")
    requests.start_hourly_outcomes_stream(
        spark, data, data, output_dir
    ).awaitTermination()
    return requests.get_hourly_outcomes_table(spark, output_dir).read()


def installment_features_stream(spark: SparkSession, data: str) -> DataFrame:
    """Compute each applicant's installment features and distinct payment count."""
    output_dir = new_scratch_dir(spark, "installments")
    installments.start(spark, data, output_dir).awaitTermination()
    return installments.get_feature_table(spark, output_dir).read()
