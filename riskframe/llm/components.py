"""Distributed connected components for graphs of any size and degree."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.kernels.graphs import contract_to_stars
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

EDGE_SCHEMA = "id long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given edges ``(id, root)``, map each ``id`` to its component's minimum id as ``root``.

    Root nodes are omitted. In each iteration, every task contracts its partition of the edges to
    stars, which are then hooked together (Liu and Tarjan, 2019). The number of iterations is
    logarithmic in the length of the longest path. ``edges`` is read twice.
    """
    while True:
        n_partitions = max(-(-edges.count() // edges_per_task), 1)
        partitioned = edges.select("id", "root").repartition(n_partitions)
        forest = materialize_to_parquet(
            partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA), "stars"
        )
        if _are_disjoint_stars(forest):
            return forest.distinct()
        edges = materialize_to_parquet(_hook_to_min_root(forest), "edges")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        ids, roots = contract_to_stars(edges["id"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch({"id": ids, "root": roots})


def _are_disjoint_stars(forest: DataFrame) -> bool:
    """Return whether every node has exactly one root, counting each root as its own root."""
    node_roots = forest.selectExpr("explode(array(id, root)) AS id", "root")
    conflict_flags = aggregate(
        node_roots.groupBy("id"), {"torn": "min(root) < max(root)"}
    )
    return conflict_flags.where("torn").count() == 0


def _hook_to_min_root(forest: DataFrame) -> DataFrame:
    """Point each node to its min root's min root, and connect its other roots to its min root."""
    # Materialize to get a plain join input, so that Spark can split a large star's skewed rows.
    min_roots = materialize_to_parquet(
        aggregate(forest.groupBy("id"), {"least": "min(root)"}), "least-roots"
    )
    grandparents = min_roots.selectExpr("id AS root", "least AS above")
    joined = forest.join(min_roots, "id").join(grandparents, "root", "left")
    relinked = joined.selectExpr(
        "IF(root = least, id, least) AS id", "coalesce(above, root) AS root"
    )
    return relinked.where("id != root").distinct()
