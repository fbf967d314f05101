"""Pack documents into fixed-capacity training sequences with little padding.

``chunk_documents`` tokenizes and splits documents, ``pack_chunks`` assigns chunks to sequences, and
``assemble_sequences`` concatenates the token ids. Bin packing only needs chunk lengths, so a task
never holds a shard's token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.frames import broadcast, materialize_with_row_ids
from riskframe.llm.kernels.ragged import (
    Ragged,
    sizes_to_bounds,
    concat_ranges,
    slice_batch,
)
from riskframe.llm.kernels.tokens import Encoder
from riskframe.llm.kernels.two_fit import best_two_fit
from riskframe.operators.frames import aggregate


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, into full chunks and a remainder.
    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields only the
    end-of-text token. Duplicate rows and rows with a null id are processed like any other document,
    and other columns are ignored.
    """
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in slice_batch(batch, "text"):
                token_ids = broadcast_encoder.value.encode(sub_batch["text"])
                n_chunks = -(-token_ids.sizes // capacity)
                doc_idx = np.repeat(np.arange(len(sub_batch)), n_chunks)
                chunk_idx = concat_ranges(0, n_chunks)
                lengths = np.minimum(
                    token_ids.sizes[doc_idx] - chunk_idx * capacity, capacity
                )
                chunks = {
                    "doc_id": sub_batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": Ragged(
                        token_ids.values, sizes_to_bounds(lengths)
                    ).to_binary(),
                }
                yield pa.record_batch(chunks)

    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return rows.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` using best-two-fit bin packing.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed in
    parallel. Each shard therefore sees the full length distribution and wastes at most its last
    sequence. Length ties are broken by ``doc_id`` and ``piece``, so the result does not depend on
    the input partitioning. Every row is packed, including duplicates. Existing ``sequence_id`` and
    ``offset`` columns are replaced.
    """
    chunks = materialize_with_row_ids(
        chunks.drop("sequence_id", "offset", "_row"), "pieces"
    )
    n_shards = max(-(-chunks.count() // shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "_row")]
        )
        lengths = shard["length"].to_numpy()
        bins = list(best_two_fit(lengths.tolist(), capacity))
        packed = Ragged(np.concatenate(bins), sizes_to_bounds(list(map(len, bins))))
        sequence_idx = packed.owners()
        starts = sizes_to_bounds(lengths[packed.values])
        columns = {
            "_row": shard["_row"].take(packed.values),
            "sequence_id": sequence_idx * n_shards + shard["shard"][0].as_py(),
            "offset": starts[:-1] - starts[packed.bounds[sequence_idx]],
        }
        return pa.table(columns)

    shard_expr = (
        f"pmod(xxhash64(coalesce(doc_id, _row), piece, length), {n_shards}) AS shard"
    )
    shards = chunks.selectExpr(shard_expr, "_row", "doc_id", "piece", "length").groupBy(
        "shard"
    )
    assignments = shards.applyInArrow(
        pack_shard, "_row long, sequence_id long, offset long"
    )
    return chunks.join(assignments, "_row").drop("_row")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    agg_exprs = {"pieces": "array_sort(collect_list(struct(offset, doc_id, ids)))"}
    return aggregate(packed_chunks.groupBy("sequence_id"), agg_exprs).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "aggregate(pieces.ids, X'', (joined, next) -> concat(joined, next)) AS ids",
    )
