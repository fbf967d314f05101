"""Online scoring: three streaming jobs that consume JSON requests.

Each loads its model once, before the stream starts, and fails fast if an artifact is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.decisions import HIGH_RISK, LOW_RISK
from riskframe.jobs.requests import (
    ANSWER_SCHEMA,
    REJECTION_SCHEMA,
    RESPONSES,
    score_requests_as_trained,
    build_responses,
)
from riskframe.models.release import load_release
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.requests import (
    IS_VALID,
    REQUEST_KEY,
    REQUESTS_NAME,
    validate_deliveries,
)
from riskframe.sources.schemas import REQUEST_LOG_SCHEMA
from riskframe.streaming import runs
from riskframe.streaming.runs import TriggerConfig

HOURLY_OUTCOMES_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "n_requests": "bigint",
    "n_rejected": "bigint",
    "n_high_risk": "bigint",
    "n_low_risk": "bigint",
}


def start_scoring_stream(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append a response for each valid delivery and quarantine invalid ones with body and reason.

    Both are written to one file sink, whose commit log guarantees exactly-once output per delivery.
    """
    responses_df = build_responses(
        _read_request_stream(spark, data, pace), load_release(spark, model)
    )
    writer = responses_df.writeStream.format("parquet").partitionBy("outcome")
    return runs.start(
        spark, writer.option("path", f"{output}/{RESPONSES}"), output, pace
    )


def start_decisions_stream(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert one decision or rejection per request, using all eight fields as in training."""
    release = load_release(spark, model)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validated_df = validate_deliveries(batch_df).distinct().persist()
        try:
            get_rejections_table(spark, output).upsert(
                validated_df.where(f"NOT {IS_VALID}")
            )
            get_decisions_table(spark, output).upsert(
                score_requests_as_trained(validated_df.where(IS_VALID), release)
            )
        finally:
            validated_df.unpersist()

    writer = _read_request_stream(spark, data, pace).writeStream.foreachBatch(
        upsert_batch
    )
    return runs.start(spark, writer, output, pace)


def start_hourly_outcomes_stream(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain hourly outcome counts. Each request counts once, even if late or redelivered."""
    responses_df = build_responses(
        _read_request_stream(spark, data, pace), load_release(spark, model)
    )
    outcomes_df = responses_df.select(REQUEST_KEY, "sent_at", "prediction")
    counts_df = (
        runs.deduplicate_stream(outcomes_df, [REQUEST_KEY])
        .groupBy(F.window("sent_at", "1 hour"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.isnull("prediction")).alias("n_rejected"),
            F.count_if(F.col("prediction") == HIGH_RISK).alias("n_high_risk"),
            F.count_if(F.col("prediction") == LOW_RISK).alias("n_low_risk"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return runs.start(
        spark,
        runs.build_upsert_writer(counts_df, get_hourly_outcomes_table(spark, output)),
        output,
        pace,
    )


def get_decisions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the decisions table maintained by ``start_decisions_stream``."""
    return KeyedTable(spark, f"{output}/decisions", ANSWER_SCHEMA, REQUEST_KEY)


def get_rejections_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of requests quarantined by ``start_decisions_stream``."""
    return KeyedTable(spark, f"{output}/rejections", REJECTION_SCHEMA, REQUEST_KEY)


def get_hourly_outcomes_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of counts maintained by ``start_hourly_outcomes_stream``."""
    return KeyedTable(
        spark, f"{output}/hourly_outcomes", HOURLY_OUTCOMES_SCHEMA, "hour_start"
    )


def _read_request_stream(
    spark: SparkSession, data: str, pace: TriggerConfig
) -> DataFrame:
    return runs.read_stream(spark, data, REQUESTS_NAME, REQUEST_LOG_SCHEMA, pace)
