"""Shared streaming helpers: file source, trigger configuration, deduplication and query startup."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.sources import files
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import Schema, to_ddl
from riskframe.sources.tables import find_table

# There is no watermark, so state grows without bound. RocksDB keeps it on disk and off the heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TriggerConfig(NamedTuple):
    """Trigger settings: one micro-batch of up to ``max_files`` files every ``interval``.

    Without an interval, the query processes all available data and then stops.
    """

    interval: str | None = None
    max_files: int = 10_000


def read_stream(
    spark: SparkSession,
    location: str,
    name: str,
    schema: Schema,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly added files."""
    path = find_table(spark, location, name)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so match a single file with a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", trigger_config.max_files
    )
    return reader.parquet(path)


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first occurrence of each row. Rows that match on ``key_columns`` must be identical.

    Streaming ``dropDuplicates`` has no partial aggregation, so tasks first deduplicate each Arrow
    batch. This prevents a heavily duplicated row from overloading one state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(key_columns)


def build_upsert_writer(stream_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into a table. Replays are idempotent."""
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query, using ``STATE_STORE_OPTIONS`` as defaults for unset session options."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    unset_options = [
        name for name in STATE_STORE_OPTIONS if spark.conf.get(name, None) is None
    ]
    for name in unset_options:
        spark.conf.set(name, STATE_STORE_OPTIONS[name])
    try:
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )
    finally:
        # The query has its own copy of the configuration, so the session's can be restored.
        for name in unset_options:
            spark.conf.unset(name)
