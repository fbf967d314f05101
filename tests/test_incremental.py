"""Test that streaming and incremental loads match a full batch run, even after failures."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskframe.jobs import refresh
from riskframe.jobs.requests import ANSWER_SCHEMA, read_responses
from riskframe.plans import features_sql, intake_sql, streams_sql
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import SOURCE_SCHEMAS
from riskframe.streaming import installments, requests, runs
from riskframe.streaming.runs import TriggerConfig
from tests.support import assert_matches_sql, derive_tables

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def shuffle_and_split(data_dir, table_name, n_parts):
    """Shuffle and split a table so that duplicates and late rows land in different parts."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    permutation = np.random.default_rng(0).permutation(len(table))
    return [table.take(indices) for indices in np.array_split(permutation, n_parts)]


def fail_after_next_upsert(monkeypatch):
    """Inject a one-time failure at the worst point: rows are written but progress is uncommitted."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        monkeypatch.setattr(KeyedTable, "upsert", original_upsert)
        raise InterruptedError

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail)


def run_incrementally(data_dir, table_name, input_dir, start_stream, monkeypatch=None):
    """Stream a table as three files over two runs.

    If ``monkeypatch`` is given, inject a failed run between them.
    """
    (input_dir / table_name).mkdir(parents=True)
    first_part, *remaining_parts = shuffle_and_split(data_dir, table_name, 3)
    pq.write_table(first_part, input_dir / table_name / "0.parquet")
    start_stream().awaitTermination()
    for i, part in enumerate(remaining_parts, 1):
        pq.write_table(part, input_dir / table_name / f"{i}.parquet")
    if monkeypatch:
        fail_after_next_upsert(monkeypatch)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_stream().awaitTermination()
    start_stream().awaitTermination()


def run_requests_incrementally(spark, data_dir, work_dir, job, monkeypatch=None):
    input_dir = work_dir / "inbox"
    output_dir = str(work_dir / "out")

    def start_stream():
        return job(spark, str(input_dir), data_dir, output_dir, ONE_FILE_PER_TRIGGER)

    run_incrementally(data_dir, "api_requests", input_dir, start_stream, monkeypatch)
    return output_dir


def test_each_request_delivery_is_scored_or_quarantined_exactly_once(
    spark, tiny_data, tmp_path
):
    output_dir = run_requests_incrementally(
        spark, tiny_data, tmp_path, requests.start_scoring_stream
    )
    responses_df = read_responses(spark, output_dir)
    predictions_df = responses_df.where("outcome = 'answered'").select(*ANSWER_SCHEMA)
    assert_matches_sql(predictions_df, streams_sql.DELIVERY_PREDICTIONS, tiny_data)
    rejected_sql = f"""
        SELECT request_id, body, status FROM api_requests
        JOIN ({intake_sql.VALIDATED_REQUESTS}) USING (request_id) WHERE status <> 'ok'"""
    quarantined_df = responses_df.where("outcome = 'rejected'").select(
        "request_id", "body", "status"
    )
    assert_matches_sql(quarantined_df, rejected_sql, tiny_data)


def test_replayed_batch_does_not_duplicate_decisions(
    spark, tiny_data, tmp_path, monkeypatch
):
    output_dir = run_requests_incrementally(
        spark, tiny_data, tmp_path, requests.start_decisions_stream, monkeypatch
    )
    decisions_df = requests.get_decisions_table(spark, output_dir).read()
    assert_matches_sql(decisions_df, streams_sql.REQUEST_DECISIONS, tiny_data)
    rejected_sql = f"""
        SELECT request_id, status, bad_field FROM ({intake_sql.VALIDATED_REQUESTS})
        WHERE status <> 'ok'"""
    quarantined_df = (
        requests.get_rejections_table(spark, output_dir).read().drop("sent_at", "body")
    )
    assert_matches_sql(quarantined_df, rejected_sql, tiny_data)


def test_late_requests_update_hourly_window_regardless_of_time_zone(
    spark, data, tmp_path, monkeypatch
):
    # This time zone skips an hour for daylight saving time within the requests' date range.
    dst_session = spark.newSession()
    dst_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    output_dir = run_requests_incrementally(
        dst_session, data, tmp_path, requests.start_hourly_outcomes_stream, monkeypatch
    )
    counts_df = requests.get_hourly_outcomes_table(spark, output_dir).read()
    assert_matches_sql(counts_df, streams_sql.HOURLY_OUTCOMES, data)


def test_installments_stream_deduplicates_payments(
    spark, tiny_data, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    def start_stream():
        return installments.start(
            spark, str(input_dir), str(output_dir), ONE_FILE_PER_TRIGGER
        )

    run_incrementally(
        tiny_data, installments.PAYMENTS_TABLE, input_dir, start_stream, monkeypatch
    )
    features_df = installments.get_feature_table(spark, str(output_dir)).read()
    assert_matches_sql(
        features_df, streams_sql.INSTALLMENT_FEATURES_WITH_COUNTS, tiny_data
    )
    assert (
        "RocksDBStateStoreProvider" in (output_dir / "checkpoint/offsets/0").read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in runs.STATE_STORE_OPTIONS)


def test_stream_fails_to_start_when_model_is_missing(spark, tiny_data, tmp_path):
    model_dir = derive_tables(tiny_data, tmp_path / "model", model_trees=None)
    with pytest.raises(FileNotFoundError, match="model_trees"):
        requests.start_scoring_stream(
            spark, tiny_data, model_dir, str(tmp_path / "out")
        )


def test_incremental_refresh_matches_batch_joined_features(
    spark, tiny_data, tmp_path, monkeypatch
):
    for name in SOURCE_SCHEMAS:
        for batch_id, part in enumerate(shuffle_and_split(tiny_data, name, 3)):
            (tmp_path / str(batch_id)).mkdir(exist_ok=True)
            pq.write_table(part, tmp_path / str(batch_id) / f"{name}.parquet")
    store_dir = str(tmp_path / "store")

    refresh.run(spark, str(tmp_path / "2"), store_dir)
    fail_after_next_upsert(monkeypatch)
    with pytest.raises(InterruptedError):
        refresh.run(spark, str(tmp_path / "0"), store_dir)
    for batch_id in "102":
        refresh.run(spark, str(tmp_path / batch_id), store_dir)

    features_df = refresh.get_feature_store(spark, store_dir).read()
    assert_matches_sql(features_df, features_sql.JOINED_FEATURES, tiny_data)
    replay_output_path = max((tmp_path / "store/joined_features").iterdir())
    assert len(pq.read_table(replay_output_path)) == 0
