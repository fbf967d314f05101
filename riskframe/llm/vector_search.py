"""Nearest neighbour search by inner product, using one-bit quantization and exact reranking.

The index and the queries are each hash-partitioned into blocks by id, so duplicate vectors do not
cause skew. Each task searches one index block for one query block and returns ``k`` rows per query.
Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.kernels.batches import to_matrix
from riskframe.llm.frames import broadcast
from riskframe.llm.kernels.one_bit_codes import QuantizedVectors, Quantizer, rerank
from riskframe.llm.kernels.ragged import Ragged
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

# The rotation matrix is broadcast and takes 64 MB at this dimension.
MAX_DIMENSION = 4096
NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double"


class VectorIndex(NamedTuple):
    """An index whose ``rows`` have ``vec_id``, ``embedding``, ``bits``, ``scale`` and ``spread``."""

    quantizer: Quantizer
    rows: DataFrame


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 42) -> VectorIndex:
    """Quantize each valid ``embedding`` to one bit per dimension, using at least ``min_bits`` bits.

    Vectors that are null or zero, contain a null or non-finite component, or have a null ``vec_id``
    are dropped. Shorter vectors are zero-padded to the longest. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    valid_df = materialize_to_parquet(_filter_valid_vectors(vectors), "vectors")
    components = valid_df.selectExpr("posexplode(embedding)").where(
        f"pos <= {MAX_DIMENSION}"
    )
    # Rounding makes the centroid independent of summation order.
    means = sorted(
        aggregate(components.groupBy("pos"), {"mean": "round(avg(col), 6)"}).collect()
    )
    if len(means) > MAX_DIMENSION:
        raise ValueError(f"vectors may have at most {MAX_DIMENSION} components")
    centroid = np.array([mean for _, mean in means] or [0.0])
    quantizer = Quantizer.around(
        centroid, -(-max(len(centroid), min_bits) // 64) * 64, seed
    )
    broadcast_quantizer = broadcast(vectors.sparkSession, quantizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bits, scale, spread = broadcast_quantizer.value.encode(
                to_matrix(batch["embedding"]).astype(float)
            )
            packed = Ragged(
                bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
            ).to_binary()
            names = [*batch.column_names, *QuantizedVectors._fields]
            yield pa.record_batch([*batch.columns, packed, scale, spread], names)

    padded = _resize_embeddings(valid_df, len(centroid))
    schema = f"{padded.schema.toDDL()}, bits binary, scale double, spread double"
    return VectorIndex(
        quantizer,
        materialize_to_parquet(padded.mapInArrow(encode, schema), "vector-index"),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` neighbours per query: ``query_id``, ``rank``, ``vec_id``, exact ``score``.

    ``queries`` has the same schema and validation as the ``build_index`` input. A query's own id is
    excluded, ties go to the smaller id, and all other rows are returned if there are fewer than
    ``k``. The error bound is ``confidence`` standard deviations; a larger value reranks more
    candidates and improves recall. Each block holds about ``block_components`` vector components.
    """
    dimension = len(index.quantizer.centre)
    queries = materialize_to_parquet(
        _resize_embeddings(_filter_valid_vectors(queries), dimension), "queries"
    )
    rows_per_block = max(block_components // max(dimension, 64), 1)
    n_index_blocks, n_query_blocks = (
        max(-(-df.count() // rows_per_block), 1) for df in (index.rows, queries)
    )
    broadcast_quantizer = broadcast(queries.sparkSession, index.quantizer)

    def search_block(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(
            broadcast_quantizer.value,
            index_block.sort_by("vec_id"),
            query_block,
            k,
            confidence,
        )

    index_blocks = _assign_block_pairs(
        index.rows, "block", n_index_blocks, "query_block", n_query_blocks
    )
    query_blocks = _assign_block_pairs(
        queries, "query_block", n_query_blocks, "block", n_index_blocks
    )
    block_pairs = index_blocks.groupBy("block", "query_block").cogroup(
        query_blocks.groupBy("block", "query_block")
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    candidates = block_pairs.applyInArrow(search_block, NEIGHBOR_SCHEMA)
    return candidates.selectExpr("query_id", rank, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return aggregate(df.groupBy("vec_id"), {"embedding": "min(embedding)"})


def _resize_embeddings(vectors: DataFrame, dimension: int) -> DataFrame:
    """Zero-pad or truncate to ``dimension``. Extra components would only be multiplied by zero."""
    zeros = f"array_repeat(0F, {dimension} - size(embedding))"
    return vectors.selectExpr(
        "vec_id", f"slice(embedding || {zeros}, 1, {dimension}) AS embedding"
    )


def _assign_block_pairs(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    block_expr = f"int(pmod(xxhash64(vec_id), {n_blocks})) AS {block_col}"
    return df.selectExpr(
        "*", block_expr, f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"
    )


def _search_block(
    quantizer: Quantizer,
    index_block: pa.Table,
    query_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    ids = index_block["vec_id"].to_numpy()
    results = [(ids[:0], ids[:0], np.empty(0))]
    if len(index_block) and len(query_block):
        vectors, queries = (
            to_matrix(block["embedding"]).astype(float)
            for block in (index_block, query_block)
        )
        bits = Ragged.from_binary(index_block["bits"].combine_chunks()).values.reshape(
            len(index_block), -1
        )
        codes = QuantizedVectors(
            bits, index_block["scale"].to_numpy(), index_block["spread"].to_numpy()
        )
        estimates = quantizer.estimates(codes, queries, confidence)
        for query_id, query, bounds in zip(
            query_block["vec_id"].to_numpy(), queries, estimates
        ):
            indices, scores = rerank(query, vectors, *bounds, k + 1)
            top_k = np.flatnonzero(ids[indices] != query_id)[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
