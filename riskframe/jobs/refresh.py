"""Incrementally refresh the joined feature table from batches of source data.

A ledger alongside the table stores each batch's previously unseen rows and, for history tables,
partial aggregates per applicant. Only applicants affected by a batch are recomputed from those
aggregates. The ledger entry is committed last, and upserted rows are recomputed rather than
incremented, so the refresh is idempotent and an interrupted batch can safely be retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql import quote_identifier
from riskframe.operators.cleaning import nullify_invalid_numbers, deduplicate_rows
from riskframe.operators.features import (
    HISTORY_AGGREGATIONS,
    build_application_features,
)
from riskframe.operators.frames import union_all
from riskframe.operators.prefilter import apply_bloom_filter
from riskframe.operators.summaries import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from riskframe.session import run_concurrently
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import (
    APPLICATIONS_TABLE,
    FINAL_TABLE_SCHEMA,
    KEY,
    SOURCE_SCHEMAS,
)
from riskframe.sources.tables import read_sources, write_and_reload_table
from riskframe.sources.versions import list_complete_versions, new_version


def run(
    spark: SparkSession, sources: str, store: str, *, multiline: bool = True
) -> None:
    """Upsert a batch (a folder with the five sources) into the feature table at ``store``."""
    upsert_batch(spark, read_sources(spark, sources, multiline=multiline), store)


def get_feature_store(spark: SparkSession, store: str) -> KeyedTable:
    """Return the joined feature table covering all batches processed so far."""
    return KeyedTable(spark, f"{store}/joined_features", FINAL_TABLE_SCHEMA, KEY)


def upsert_batch(
    spark: SparkSession, batch: Mapping[str, DataFrame], store: str
) -> None:
    """Upsert features computed from raw rows of the five sources, any of which may be empty."""
    ledger_path = f"{store}/ledger"
    previous_versions = list(list_complete_versions(spark, ledger_path))
    with new_version(spark, ledger_path) as folder:
        write_tasks = [
            partial(_record, name, batch[name], previous_versions, folder)
            for name in SOURCE_SCHEMAS
        ]
        changes = dict(zip(SOURCE_SCHEMAS, run_concurrently(spark, write_tasks)))
        affected_keys_df = union_all(df.select(KEY) for df in changes.values())

        def load_summaries(name: str) -> DataFrame:
            if not previous_versions:
                return changes[name]
            stored_df = _read_all(
                changes[name], previous_versions, _summary_table_name(name)
            )
            return changes[name].unionByName(
                apply_bloom_filter(stored_df, affected_keys_df, [KEY])
            )

        # All five join inputs use the same Bloom filter, so false positives also get complete rows.
        joined_df = load_summaries(APPLICATIONS_TABLE)
        for name, aggregations in HISTORY_AGGREGATIONS.items():
            joined_df = joined_df.join(
                merge_partial_aggregates(load_summaries(name), KEY, aggregations),
                KEY,
                "left",
            )
        get_feature_store(spark, store).upsert(joined_df)


def _record(
    name: str, rows: DataFrame, earlier: Sequence[str], folder: str
) -> DataFrame:
    """Write a source's unseen rows to the ledger and return one summary row per applicant."""
    new_df = deduplicate_rows(rows.where(f"{KEY} IS NOT NULL"))
    if earlier:
        seen_df = apply_bloom_filter(
            _read_all(new_df, earlier, name), new_df, new_df.columns
        )
        join_condition = " AND ".join(
            f"new.{c} <=> seen.{c}" for c in map(quote_identifier, new_df.columns)
        )
        new_df = new_df.alias("new").join(
            seen_df.alias("seen"), F.expr(join_condition), "left_anti"
        )
    cleaned_df = nullify_invalid_numbers(write_and_reload_table(new_df, folder, name))
    if name == APPLICATIONS_TABLE:
        summary_df = build_application_features(cleaned_df)
    else:
        summary_df = compute_partial_aggregates(
            cleaned_df, KEY, HISTORY_AGGREGATIONS[name]
        )
    return write_and_reload_table(summary_df, folder, _summary_table_name(name))


def _read_all(template_df: DataFrame, folders: Sequence[str], name: str) -> DataFrame:
    paths = [f"{folder}/{name}.parquet" for folder in folders]
    return template_df.sparkSession.read.schema(template_df.schema).parquet(*paths)


def _summary_table_name(source: str) -> str:
    return f"{source}_by_applicant"
