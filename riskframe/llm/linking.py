"""Find spanning edges between matching group members without materializing all pairs.

Each member is first compared with its group's anchor, the member with the smallest id. This
resolves a group of duplicates of any size in linear time. Only members that do not match the anchor
are then compared with all the others. That pass runs on pairs of blocks, each of which emits at
most one edge per member. Two members that both match the anchor are already connected and need no
comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.components import EDGE_SCHEMA
from riskframe.llm.frames import with_group_aggregates
from riskframe.llm.kernels.graphs import (
    LinkPredicate,
    roots_by_first_node,
    roots_by_search,
)
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

BLOCK_BYTES = 4 << 20
ANCHOR_CELLS_PER_BLOCK = 16
EDGES_PER_BATCH = 10_000
CELL_KEY = ["grp", "block", "partner"]


def block_weight(n_bytes: str, block_rows: int) -> str:
    """Return SQL for the fraction of a block a member fills, by row count or by payload size."""
    return f"greatest(1D / {block_rows}, {n_bytes} / {BLOCK_BYTES}D) AS weight"


def assign_anchors(members: DataFrame) -> DataFrame:
    """Add each group's ``anchor`` and ``load`` to ``(grp, id, weight)`` rows; drop singletons."""
    agg_exprs = {"anchor": "min(id)", "load": "sum(weight)", "n_members": "count(*)"}
    memberships = with_group_aggregates(
        members, "grp", "id", agg_exprs, having="n_members > 1"
    )
    return materialize_to_parquet(memberships.drop("n_members"), "seats")


def find_spanning_edges(
    memberships: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.Array], LinkPredicate],
) -> DataFrame:
    """Return ``(id, root)`` edges with the same connectivity as all matching pairs within groups.

    ``memberships`` is the output of ``assign_anchors``. ``payloads`` holds each ``id`` and the
    binary ``payload`` to compare.
    """
    anchor_edges = _compare_within_cells(
        _anchor_cells(memberships), payloads, make_predicate, roots_by_first_node
    )
    return anchor_edges.unionByName(
        _compare_within_cells(
            _build_block_pairs(memberships, anchor_edges),
            payloads,
            make_predicate,
            roots_by_search,
        )
    )


def _hash_block_id(n_blocks: str) -> str:
    return f"pmod(xxhash64(id), {n_blocks})"


def _anchor_cells(memberships: DataFrame) -> DataFrame:
    """Assign each member to one cell per anchor. Only anchors repeat, so cells can be small."""
    non_anchors = memberships.where("id != anchor").groupBy("anchor", "id")
    pairs = aggregate(
        non_anchors, {"n_cells": f"ceil({ANCHOR_CELLS_PER_BLOCK} * max(load))"}
    )
    block_expr = f"{_hash_block_id('n_cells')} AS block"
    id_expr = "explode(array(anchor, id)) AS id"
    return pairs.selectExpr(
        "anchor AS grp", block_expr, "0L AS partner", id_expr
    ).distinct()


def _build_block_pairs(memberships: DataFrame, anchor_edges: DataFrame) -> DataFrame:
    """Pair each block of members that did not match the anchor with the group's other blocks.

    Blocks of unmatched (``loose``) members are numbered first.
    """
    matched = anchor_edges.selectExpr(
        "id", "root AS anchor", "true AS passed"
    ).distinct()
    flagged = memberships.join(matched, ["id", "anchor"], "left").selectExpr(
        "grp", "id", "weight", "id != anchor AND passed IS NULL AS loose"
    )
    block_counts = {
        "n_loose": "ceil(sum(IF(loose, weight, 0)))",
        "n_tied": "ceil(sum(IF(loose, 0, weight)))",
    }
    unresolved = with_group_aggregates(
        flagged, "grp", "id", block_counts, having="n_loose > 0"
    )
    block_pairs = unresolved.selectExpr(
        "grp",
        "id",
        f"IF(loose, {_hash_block_id('n_loose')}, n_loose + {_hash_block_id('n_tied')}) AS own",
        "explode(sequence(0, n_loose + IF(loose, n_tied, 0) - 1)) AS other",
    )
    # Skip self-pairs. All rows in a block pair are compared, so comparisons within an unmatched
    # block already happen when it is paired with the anchor's block.
    cross_pairs = block_pairs.where("own != other")
    return cross_pairs.selectExpr(
        "grp", "least(own, other) block", "greatest(own, other) partner", "id"
    )


def _compare_within_cells(
    cells: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.Array], LinkPredicate],
    find_roots: Callable[[int, LinkPredicate], np.ndarray],
) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = {"id": [], "root": []}
        for cell in _regroup_by_cell(batches):
            ids = cell["id"].to_numpy()
            roots = ids[find_roots(len(ids), make_predicate(cell["payload"]))]
            edges["id"] += ids[ids != roots].tolist()
            edges["root"] += roots[ids != roots].tolist()
            if len(edges["id"]) >= EDGES_PER_BATCH:
                yield pa.record_batch(edges)
                edges = {"id": [], "root": []}
        if edges["id"]:
            yield pa.record_batch(edges)

    sorted_cells = (
        cells.join(payloads, "id")
        .repartition(*CELL_KEY)
        .sortWithinPartitions(*CELL_KEY, "id")
    )
    return materialize_to_parquet(
        sorted_cells.mapInArrow(emit_edges, EDGE_SCHEMA), "links"
    )


def _regroup_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches by cell. Most cells have two rows, too few to justify a grouped map."""

    def iter_cell_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in CELL_KEY])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[start].tolist(), batch.slice(start, end - start)

    for _, slices in groupby(iter_cell_slices(), itemgetter(0)):
        yield pa.concat_batches([sub_batch for _, sub_batch in slices])
