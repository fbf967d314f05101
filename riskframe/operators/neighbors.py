"""Distributed k-nearest-neighbour self-join that avoids comparing all pairs.

1. Among duplicate vectors, only the ``k + 1`` smallest keys can be neighbours. The remaining
   duplicates are resolved with a join, so a very frequent vector cannot skew the search.
2. The space is partitioned into task-sized cells from a sample, as in range partitioning.
3. Each point gets the smallest radius that contains ``k`` other points from its own cell.
4. Each point is replicated only to cells that may have points in that radius; each returns ``k``.
5. A window selects the ``k`` nearest of these candidates.

In low dimensions the radius rarely crosses a cell boundary. With dozens of dimensions it overlaps
many cells. A lower target recall shrinks the radius as far as the measured recall allows, down to
a linear-cost search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import seeded_uniform
from riskframe.functions.sql import INFINITY
from riskframe.kernels.batches import to_matrix
from riskframe.kernels.proximity import KDTree, NeighborIndex
from riskframe.operators.frames import with_columns
from riskframe.sources.schemas import KEY
from riskframe.sources.scratch import materialize

N_NEIGHBORS = 5
# Presets for ``recall``: the minimum fraction of returned pairs that are true nearest neighbours.
EXACT_RECALL = 1.0
APPROX_RECALL = 0.9
MIN_RECALL = 0.0

CELL_POINTS = 1 << 15
MIN_CELLS = 8
SAMPLES_PER_CELL = 24
# Caps the sample used to build the k-d tree at 128 MiB; beyond that, cells hold more points.
MAX_SAMPLE_VALUES = 1 << 24

EXACT_RADIUS_FACTOR = 1.0
CANDIDATE_RADIUS_FACTORS = (
    0.01,
    0.1,
    0.2,
    0.3,
    0.4,
    0.5,
    0.6,
    0.8,
    EXACT_RADIUS_FACTOR,
)
N_PROBES = 1000
# Probe recall must exceed the target by this margin, which is six standard errors at 90%.
RECALL_MARGIN = 0.06

log = logging.getLogger(__name__)


def nearest_neighbors(
    df: DataFrame,
    columns: Sequence[str],
    k: int = N_NEIGHBORS,
    recall: float = EXACT_RECALL,
    key: str = KEY,
) -> DataFrame:
    """Return one row per key and ``neighbor_rank`` with ``neighbor_id`` and Euclidean ``distance``.

    Columns must hold finite numbers and keys must be unique integers; ties go to the smaller key.
    At least a ``recall`` fraction of the pairs are within the true k-th neighbour distance. ``df``
    is read twice, so it should be a plain scan or materialized.
    """
    vector = F.array(*columns).cast("array<double>")
    points_df = df.select(F.col(key).cast("bigint").alias("id"), vector.alias("vector"))
    # Spark also applies a row_number filter within each task, before the shuffle.
    row_num = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates_df = materialize(
        points_df.withColumn("copy", row_num).where(f"copy <= {k + 1}")
    )

    index = CellIndex(
        candidates_df.drop("copy"), len(columns), k, exact := recall >= EXACT_RECALL
    )
    radius_factor = (
        EXACT_RADIUS_FACTOR if exact else index.least_reach(recall + RECALL_MARGIN)
    )
    neighbors_df = index.search(
        index.residents.withColumn("reach", F.lit(radius_factor))
    ).drop("reach")
    return neighbors_df.unionByName(
        _get_duplicate_neighbors(points_df, candidates_df, k)
    ).withColumnRenamed("id", key)


def _get_duplicate_neighbors(
    points: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Pair each duplicate excluded from the search with the ``k`` smallest ids of its vector."""
    frequent_vectors_df = (
        candidates_df.groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("first_ids"))
        .where(f"size(first_ids) > {k}")
    )
    # Use an inner join so AQE can split skewed partitions when one vector is very frequent.
    duplicates_df = points.join(frequent_vectors_df, "vector").where(
        f"id > first_ids[{k}]"
    )
    return duplicates_df.selectExpr(
        "id", f"posexplode(slice(first_ids, 1, {k}))"
    ).selectExpr(
        "id", "pos + 1 AS neighbor_rank", "col AS neighbor_id", "0D AS distance"
    )


class CellIndex:
    """Partitioned spatial index. ``residents`` holds each point with its ``cell`` and ``radius``."""

    def __init__(self, points: DataFrame, width: int, k: int, exact: bool):
        self._k = k
        self._n_points = max(1, points.count())
        self._cells = self._cut_cells(points, width)
        self.residents = materialize(self._with_radius(self._with_cell(points), exact))
        self._cells.shrink_to(*self._extents(width))

    def search(self, queries_df: DataFrame) -> DataFrame:
        """Return ranked neighbours of the given indexed points, scaling each radius by ``reach``."""
        k = self._k

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            point_batches, local_index = [], None
            for batch in batches:
                n_indexed = batch["reach"].null_count
                if n_indexed:
                    point_batches.append(batch.slice(0, n_indexed))
                query_batch = batch.slice(n_indexed)
                if not (len(query_batch) and point_batches):
                    continue
                if local_index is None:
                    table = pa.Table.from_batches(point_batches)
                    local_index = NeighborIndex(
                        table["id"].to_numpy(), to_matrix(table["vector"])
                    )
                ids, radii, factors = (
                    query_batch[name].to_numpy() for name in ("id", "radius", "reach")
                )
                vectors = to_matrix(query_batch["vector"])
                neighbors, distances = local_index.nearest(
                    ids, vectors, radii, factors, k
                )
                rows, ranks = np.nonzero(~np.isnan(distances))
                yield pa.record_batch(
                    [
                        ids[rows],
                        factors[rows],
                        neighbors[rows, ranks],
                        distances[rows, ranks],
                    ],
                    ["id", "reach", "neighbor_id", "distance"],
                )

        # Indexed points have a null reach and sort first. Only they are buffered; queries stream.
        combined_df = self.residents.unionByName(
            self.visits(queries_df), allowMissingColumns=True
        )
        candidates_df = (
            combined_df.repartitionById(self._cells.count, "cell")
            .sortWithinPartitions("reach")
            .mapInArrow(
                search_partition,
                "id bigint, reach double, neighbor_id bigint, distance double",
            )
        )
        distance_window = Window.partitionBy("id", "reach").orderBy(
            "distance", "neighbor_id"
        )
        rank = F.row_number().over(distance_window).alias("neighbor_rank")
        ranked_df = candidates_df.select("id", "reach", rank, "neighbor_id", "distance")
        return ranked_df.where(f"neighbor_rank <= {k}")

    def least_reach(self, target_recall: float) -> float:
        """Return the smallest radius factor that meets ``target_recall`` on random probe queries."""
        probes_df = self._sample(self.residents, "probe", N_PROBES)
        neighbors_df = self.search(
            probes_df.withColumn(
                "reach", F.explode(F.lit(list(CANDIDATE_RADIUS_FACTORS)))
            )
        )
        exact_distance = F.when(
            F.col("reach") == EXACT_RADIUS_FACTOR, F.col("distance")
        )
        is_hit = F.col("distance") <= F.max(exact_distance).over(
            Window.partitionBy("id")
        )
        recalls = (
            neighbors_df.withColumn("hit", is_hit.cast("int"))
            .groupBy("reach")
            .avg("hit")
            .collect()
        )
        eligible = [
            (factor, recall) for factor, recall in recalls if recall >= target_recall
        ]
        factor, recall = min(eligible, default=(EXACT_RADIUS_FACTOR, 1.0))
        log.info(
            "searching neighbours with reach %s, measured recall %.3f", factor, recall
        )
        return factor

    def _sample(self, points: DataFrame, salt: str, approx_size: int) -> DataFrame:
        return points.where(
            f"{seeded_uniform(salt, 'id')} < {approx_size} / {self._n_points}"
        )

    def _cut_cells(self, points: DataFrame, width: int) -> KDTree:
        n_cells = max(MIN_CELLS, math.ceil(self._n_points / CELL_POINTS))
        n_cells = min(n_cells, MAX_SAMPLE_VALUES // (SAMPLES_PER_CELL * width))
        sample = self._sample(points, "cells", n_cells * SAMPLES_PER_CELL).toArrow()
        # Binary splits leave cells between 50% and 100% full, so add headroom to the capacity.
        capacity = math.ceil(1.25 * len(sample) / n_cells)
        return KDTree(to_matrix(sample["vector"]), capacity)

    def _with_cell(self, points: DataFrame) -> DataFrame:
        tree = self._cells

        @F.arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.locate(to_matrix(vectors)))

        return points.withColumn("cell", assign_cell("vector"))

    def _with_radius(self, points: DataFrame, exact: bool) -> DataFrame:
        k = self._k
        radius_factor = EXACT_RADIUS_FACTOR if exact else min(CANDIDATE_RADIUS_FACTORS)

        def compute_radii(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                ids = table["id"].to_numpy()
                vectors = to_matrix(table["vector"])
                unbounded = np.full(len(table), np.inf)
                factors = np.full(len(table), radius_factor)
                _, distances = NeighborIndex(ids, vectors).nearest(
                    ids, vectors, unbounded, factors, k
                )
                radii = pa.array(np.fmin(distances[:, -1], unbounded))
                yield from table.append_column("radius", radii).to_batches()

        partitioned_df = points.repartitionById(self._cells.count, "cell")
        return partitioned_df.mapInArrow(
            compute_radii, f"{points.schema.toDDL()}, radius double"
        )

    def _extents(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect the min and max per cell and axis. The result is smaller than the tree's sample."""
        grouped = self.residents.selectExpr("cell", "posexplode(vector)").groupBy(
            "cell", "pos"
        )
        bounds_table = grouped.agg(F.min("col"), F.max("col")).toArrow()
        cells, axes, *bounds = map(np.asarray, bounds_table.columns)
        mins, maxs = self._cells.no_extents(width)
        mins[cells, axes], maxs[cells, axes] = bounds
        return mins, maxs

    def visits(self, queries_df: DataFrame) -> DataFrame:
        """Replicate each query to every cell within its scaled search radius.

        The radius is unbounded in the query's own cell, so even a narrow search finds ``k``
        neighbours.
        """
        tree = self._cells

        def replicate_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                search_radii = batch["radius"].to_numpy() * batch["reach"].to_numpy()
                for cell, rows in tree.within(to_matrix(batch["vector"]), search_radii):
                    cell_ids = pa.array(np.full(len(rows), cell, np.int32))
                    yield batch.take(rows).append_column("cell", cell_ids)

        renamed_df = queries_df.withColumnRenamed("cell", "home")
        replicated_df = renamed_df.mapInArrow(
            replicate_queries, f"{renamed_df.schema.toDDL()}, cell int"
        )
        return with_columns(
            replicated_df, {"radius": f"IF(cell = home, {INFINITY}, radius)"}
        ).drop("home")
