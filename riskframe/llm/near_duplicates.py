"""Near-duplicate detection using SetSketch LSH, verified against full shingle sets.

1. Sketch each document's set of word shingles in one pass, and deduplicate identical sets.
2. Assign sets that agree on a band of registers to the same LSH bucket.
3. Within each bucket, filter out chance collisions using the joint likelihood of two sketches. The
   remaining connected components are the candidate clusters.
4. Re-read only the texts in candidate clusters, and verify edges within each cluster on full sets.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.components import connected_components
from riskframe.llm.frames import skew_join, map_texts
from riskframe.llm.kernels.ragged import Ragged
from riskframe.llm.kernels.set_sketch import (
    N_REGISTERS,
    SKETCH_DTYPE,
    REGISTER_TYPE,
    compute_sketches,
)
from riskframe.llm.kernels.similarity import (
    sketch_similarity_predicate,
    exact_similarity_predicate,
)
from riskframe.llm.kernels.words import NOT_SPACE, find_words, mix64, shingles
from riskframe.llm.linking import assign_anchors, find_spanning_edges, block_weight
from riskframe.operators.frames import aggregate
from riskframe.operators.prefilter import apply_bloom_filter
from riskframe.sources.tables import materialize_to_parquet


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_probability: float = 1e-5,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split into words on ASCII whitespace, ignoring ASCII case. A text with fewer than
    ``shingle_words`` words forms a single shingle. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``percent`` percent. Each connected component is
    identified by its smallest id, which is the document to keep. LSH banding misses a pair exactly
    at the threshold with probability at most ``miss_probability``; there are no false positives.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are
    kept and have no component. Rows with the same id share a component. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be 1 to 100 percent"
        )
    docs = docs.selectExpr("bigint(doc_id) AS id", "text")
    sketches = materialize_to_parquet(
        _sketch_documents(docs, shingle_words), "sketches"
    )
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    agg_exprs = {
        "id": "min(id)",
        "payload": "any_value(payload)",
        "n_copies": "count(*)",
    }
    unique_sketches = materialize_to_parquet(
        aggregate(valid_sketches.groupBy("digest"), agg_exprs), "unequal-sets"
    )
    canonical_ids = unique_sketches.where("n_copies > 1").selectExpr(
        "digest", "id AS root"
    )
    duplicate_edges = skew_join(
        valid_sketches.select("digest", "id"), canonical_ids, "digest", "id"
    ).drop("digest")

    width = band_width(percent, miss_probability)
    buckets = _assign_lsh_buckets(unique_sketches, width, block_rows)
    sets = _materialize_shingle_sets(
        docs, _find_candidate_clusters(unique_sketches, buckets, percent), shingle_words
    )
    clusters = assign_anchors(
        sets.selectExpr("grp", "id", block_weight("n_bytes", block_rows))
    )
    groups = _select_verification_groups(clusters, buckets, N_REGISTERS // width)
    edges = find_spanning_edges(
        groups,
        sets.select("id", "payload"),
        partial(exact_similarity_predicate, percent=percent),
    )
    components = connected_components(
        edges.unionByName(materialize_to_parquet(duplicate_edges, "copies"))
    )
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def remove_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share a non-null id are deduplicated, keeping the one whose text sorts first.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, **kwargs).where("NOT kept").select("doc_id")
    )
    rows = docs.selectExpr("doc_id", "struct(*) AS doc")
    # Spark deduplicates within each partition before the shuffle, and the join reuses that shuffle.
    rank_expr = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY doc.text NULLS LAST) AS place"
    )
    unique_rows = (
        rows.where("doc_id IS NOT NULL")
        .selectExpr("*", rank_expr)
        .where("place = 1")
        .drop("place")
    )
    retained_rows = unique_rows.join(duplicate_ids, "doc_id", "left_anti")
    return retained_rows.unionByName(rows.where("doc_id IS NULL")).select("doc.*")


def band_width(percent: int, miss_probability: float) -> int:
    """Return the widest band whose miss rate at the threshold is at most ``miss_probability``."""
    for width in range(N_REGISTERS, 0, -1):
        if (1 - (percent / 100) ** width) ** (N_REGISTERS // width) <= miss_probability:
            return width
    raise ValueError(f"no banding misses a similarity of {percent}% that rarely")


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    words = find_words(Ragged.from_binary(texts), NOT_SPACE).hashes
    return shingles(words, shingle_words, whole_if_short=True).distinct()


def _sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest for exact matching, and sketch ``payload``."""

    def sketch_batch(texts: pa.Array) -> list:
        sets = _shingle_sets(texts, shingle_words)
        digests = np.column_stack(
            [sets.reduce(sets.values), sets.reduce(mix64(sets.values))]
        )
        bounds = np.arange(sets.n_rows + 1)
        digest = Ragged(digests.ravel(), 2 * bounds)
        payload = Ragged(compute_sketches(sets), bounds)
        return [sets.sizes, digest.to_binary(), payload.to_binary()]

    return map_texts(
        docs, sketch_batch, "n_shingles long, digest binary, payload binary", ["id"]
    )


def _assign_lsh_buckets(sketches: DataFrame, width: int, block_rows: int) -> DataFrame:
    """Assign each sketch to one bucket per band of ``width`` registers; drop singleton buckets."""
    n_bytes = width * REGISTER_TYPE.itemsize
    bands = sketches.selectExpr(
        "*", f"explode(sequence(0, {N_REGISTERS // width - 1})) AS band"
    )
    bucket_expr = (
        f"xxhash64(band, substring(payload, band * {n_bytes} + 1, {n_bytes})) AS grp"
    )
    return assign_anchors(
        bands.selectExpr(
            bucket_expr, "id", block_weight(str(SKETCH_DTYPE.itemsize), block_rows)
        )
    )


def _find_candidate_clusters(
    sketches: DataFrame, buckets: DataFrame, percent: int
) -> DataFrame:
    """Return ``(grp, id)`` cluster memberships for the sets that may have a near duplicate."""
    candidates = apply_bloom_filter(sketches.select("id", "payload"), buckets, ["id"])
    candidates = materialize_to_parquet(
        candidates.join(buckets, "id", "left_semi"), "seated-sketches"
    )
    edges = find_spanning_edges(
        buckets, candidates, partial(sketch_similarity_predicate, percent=percent)
    )
    clusters = connected_components(edges).selectExpr(
        "root AS grp", "explode(array(id, root)) AS id"
    )
    return materialize_to_parquet(clusters.distinct(), "families")


def _materialize_shingle_sets(
    docs: DataFrame, clusters: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> list:
        sets = _shingle_sets(texts, shingle_words)
        return [sets.sizes * sets.values.itemsize, sets.to_binary()]

    texts = apply_bloom_filter(docs, clusters, ["id"]).join(clusters, "id")
    return materialize_to_parquet(
        map_texts(texts, shingle_batch, "n_bytes long, payload binary", ["grp", "id"]),
        "sets",
    )


def _select_verification_groups(
    clusters: DataFrame, buckets: DataFrame, n_bands: int
) -> DataFrame:
    """Keep each cluster whole or split it by LSH bucket, to minimize worst-case set replication.

    Either way, every pair that shares a band ends up in a common group. Splitting avoids quadratic
    cost on a large, sparsely connected cluster, such as a long chain of revisions.
    """
    large_clusters = clusters.where(f"load > {n_bands}").selectExpr(
        "grp AS family", "id", "weight"
    )
    if large_clusters.isEmpty():
        return clusters
    members = large_clusters.join(buckets.select("grp", "id"), "id")
    subgroups = assign_anchors(
        members.selectExpr("xxhash64(family, grp) AS grp", "id", "weight")
    )
    return clusters.where(f"load <= {n_bands}").unionByName(subgroups)
