"""Store a corpus as a single Simple-8b encoded stream of token ids in ascending ``doc_id`` order.

A token folder contains:

- ``segments/``: one Parquet file per shard (a ``doc_id`` range). Each row is a segment of whole
  documents: their ``doc_ids`` and ``n_tokens``, the ``start`` offset of its first token in the
  shard, the little-endian 64-bit ``words`` and ``escapes``, and ``block_offsets`` into the words.
- ``manifest.json``: the format and the token count of each shard. It is written last.

Parquet is only a container. It lets Spark commit the files on any storage despite task failures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.frames import broadcast
from riskframe.llm.kernels import simple8b
from riskframe.llm.kernels.ragged import Ragged, sizes_to_bounds, slice_batch
from riskframe.llm.kernels.tokens import ID_TYPE, Encoder
from riskframe.sources import files

FORMAT = f"simple8b-blocks-of-{simple8b.BLOCK_VALUES}"
SEGMENT_SCHEMA = (
    "shard int, start long, length long, doc_ids array<long>, n_tokens array<long>, "
    "words binary, block_offsets array<long>, escapes binary"
)


def write_tokens(docs: DataFrame, encoder: Encoder, folder: str) -> None:
    """Tokenize the full ``text`` of every row and write a new token folder.

    A null or empty text is encoded as just the end token. Rows with a null ``doc_id`` come first,
    and rows with the same id are all written, sorted by text. Other columns are ignored. Empty
    input produces a folder with no documents.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast(spark, encoder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for sub_batch in slice_batch(batch, "text"):
                ids = broadcast_encoder.value.encode(sub_batch["text"])
                encoded = simple8b.encode(ids.values)
                segment = {
                    "shard": TaskContext.get().partitionId(),
                    "start": start,
                    "length": len(ids.values),
                    "doc_ids": sub_batch["doc_id"].to_pylist(),
                    "n_tokens": ids.sizes,
                    "words": encoded.words.tobytes(),
                    "block_offsets": encoded.block_offsets,
                    "escapes": encoded.escapes.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([segment], arrow_schema)
                start += len(ids.values)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(
        f"{folder}/segments", compression="none"
    )
    # Collects only one row per task that wrote a file.
    length_by_shard = dict(
        _read_segments(spark, folder).groupBy("shard").sum("length").collect()
    )
    shard_lengths = [
        length_by_shard.get(shard, 0)
        for shard in range(max(length_by_shard, default=-1) + 1)
    ]
    manifest = {
        "format": FORMAT,
        "end_id": encoder.end_id,
        "shard_lengths": shard_lengths,
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. No shuffle is required.
    """
    shard_offsets = _read_shard_offsets(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            values = simple8b.decode(_to_encoded_blocks(segment)).astype(ID_TYPE)
            ids = Ragged(values, sizes_to_bounds(segment["n_tokens"]))
            documents = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": shard_offsets[segment["shard"]]
                + segment["start"]
                + ids.bounds[:-1],
                "n_tokens": ids.sizes,
                "ids": ids.to_binary(),
            }
            yield pa.record_batch(documents)

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_segments(spark, folder).mapInArrow(decode, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the token range ``[start, end)`` as chunks of ``ids``, each with its ``start`` offset.

    Only the shards and blocks that overlap the range are read and decoded.
    """
    shard_offsets = _read_shard_offsets(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            offset = int(shard_offsets[segment["shard"]]) + segment["start"]
            local_start = max(start - offset, 0)
            local_end = min(end - offset, segment["length"])
            if local_start < local_end:
                ids = simple8b.decode(
                    _to_encoded_blocks(segment), local_start, local_end
                ).astype(ID_TYPE)
                yield pa.record_batch(
                    {"start": [offset + local_start], "ids": [ids.tobytes()]}
                )

    first_shard, last_shard = (
        shard_offsets.searchsorted([start, end - 1], side="right") - 1
    )
    segments = _read_segments(spark, folder).where(
        f"shard BETWEEN {first_shard} AND {last_shard}"
    )
    return segments.mapInArrow(decode, "start long, ids binary")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_shard_offsets(spark: SparkSession, folder: str) -> np.ndarray:
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(
            f"{folder} is in the format {manifest['format']}, not {FORMAT}"
        )
    return sizes_to_bounds(manifest["shard_lengths"])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _to_encoded_blocks(segment: dict) -> simple8b.EncodedBlocks:
    words = np.frombuffer(segment["words"], simple8b.WORD_TYPE)
    escapes = np.frombuffer(segment["escapes"], simple8b.WORD_TYPE)
    return simple8b.EncodedBlocks(words, np.array(segment["block_offsets"]), escapes)
