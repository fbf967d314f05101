"""Class rebalancing for a training table with binary labels.

Keys must be unique integers, labels 0 or 1 and feature columns finite doubles. Inputs are read
several times, so pass a plain scan or a materialized DataFrame. Sampling uses seeded hashes, so
results are deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.draws import SEED, seeded_hash, seeded_uniform
from riskframe.functions.sql import array, quote_identifier
from riskframe.operators.frames import with_columns
from riskframe.operators.neighbors import EXACT_RECALL, N_NEIGHBORS, nearest_neighbors
from riskframe.operators.running import add_row_numbers
from riskframe.operators.splits import CLASSES, StratifiedShuffle
from riskframe.session import run_concurrently, get_task_count
from riskframe.sources.schemas import KEY, LABEL

# Target minority-to-majority ratios after oversampling and after undersampling.
OVERSAMPLE_RATIO = Fraction(3, 10)
UNDERSAMPLE_RATIO = Fraction(4, 5)
DRAWS_PER_TASK = 1 << 22

log = logging.getLogger(__name__)


class ClassCounts(NamedTuple):
    """The minority class label (1 on a tie) and the row count of each class."""

    minority: int
    n_minority: int
    n_majority: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        """Count the rows in each class."""
        counts = df.selectExpr(
            *[f"count_if({LABEL} = {target})" for target in CLASSES]
        ).first()
        return cls(int(counts[1] <= counts[0]), min(counts), max(counts))

    @property
    def sizes(self) -> dict[int, int]:
        """Row counts keyed by class label."""
        return {
            c: self.n_minority if c == self.minority else self.n_majority
            for c in CLASSES
        }

    def minority_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of the minority class."""
        return df.where(f"{LABEL} = {self.minority}")

    def n_lacking(self, ratio: Fraction) -> int:
        """Return the synthetic row count needed to reach a minority-to-majority ``ratio``."""
        if self.n_minority < 2:
            return 0
        return max(0, math.floor(ratio * self.n_majority) - self.n_minority)


def class_weights(df: DataFrame) -> DataFrame:
    """Return the row count, proportion and balanced weight of each class present."""
    counts = ", ".join(f"{target}, count_if({LABEL} = {target})" for target in CLASSES)
    totals = df.selectExpr(
        f"map_filter(map({counts}), (_, n) -> n > 0) AS sizes", "count(*) AS n"
    )
    classes = totals.selectExpr(
        f"explode(sizes) AS ({LABEL}, n_rows)", "size(sizes) AS k", "n"
    )
    return classes.selectExpr(
        LABEL, "n_rows", "n_rows / n AS share", "n / (k * n_rows) AS balanced_weight"
    )


def oversample(
    df: DataFrame,
    columns: Sequence[str],
    ratio: Fraction = Fraction(1),
    recall: float = EXACT_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Oversample the minority class to ``ratio`` of the majority (SMOTE, Chawla et al., 2002).

    Each synthetic row interpolates by a random factor ``gap`` between a random minority row, whose
    key it inherits, and one of that row's five nearest neighbours in the class. A ``recall`` below
    1 allows approximate nearest-neighbour search.
    """
    counts = ClassCounts.of(df)
    return _add_synthetic_rows(
        df, columns, counts, counts.n_lacking(ratio), recall, seed
    )


def undersample(
    df: DataFrame, ratio: Fraction = UNDERSAMPLE_RATIO, seed: int = SEED
) -> DataFrame:
    """Randomly drop majority rows to reach a minority-to-majority ``ratio``."""
    counts = ClassCounts.of(df)
    return _downsample_majority(df, counts, math.floor(counts.n_minority / ratio), seed)


def rebalance(
    df: DataFrame,
    columns: Sequence[str],
    recall: float = EXACT_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Oversample to a minority-to-majority ratio of 0.3, then undersample to reach 0.8."""
    counts = ClassCounts.of(df)
    n_synthetic = counts.n_lacking(OVERSAMPLE_RATIO)
    n_minority = counts.n_minority + n_synthetic
    n_majority = min(counts.n_majority, math.floor(n_minority / UNDERSAMPLE_RATIO))
    log.info(
        "classes after rebalancing: %s",
        ClassCounts(counts.minority, n_minority, n_majority).sizes,
    )
    downsampled_df = _downsample_majority(df, counts, n_majority, seed)
    return _add_synthetic_rows(
        downsampled_df, columns, counts, n_synthetic, recall, seed
    )


def mark_non_synthetic(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project rows to the output schema of ``oversample``, flagged as non-synthetic."""
    metadata_exprs = [
        "false AS synthetic",
        "bigint(NULL) AS neighbor_id",
        "double(NULL) AS gap",
    ]
    return df.selectExpr(KEY, LABEL, *metadata_exprs, *map(quote_identifier, columns))


def _downsample_majority(
    df: DataFrame, counts: ClassCounts, sample_size: int, seed: int
) -> DataFrame:
    if sample_size >= counts.n_majority:
        return df
    majority = StratifiedShuffle(
        df.where(f"{LABEL} != {counts.minority}"), "thin", seed=seed
    )
    return df.where(f"{majority.part({1 - counts.minority: [sample_size]})} = 0")


def _add_synthetic_rows(
    df: DataFrame,
    columns: Sequence[str],
    counts: ClassCounts,
    n_synthetic: int,
    recall: float,
    seed: int,
) -> DataFrame:
    original_df = mark_non_synthetic(df, columns)
    if n_synthetic == 0:
        return original_df

    spark = df.sparkSession
    k = min(N_NEIGHBORS, counts.n_minority - 1)
    n_tasks = max(get_task_count(spark), n_synthetic // DRAWS_PER_TASK)
    draws = spark.range(0, n_synthetic, numPartitions=n_tasks).selectExpr(
        f"pmod({seeded_hash('segment', 'id', seed=seed)}, {counts.n_minority * k}) AS segment",
        f"{seeded_uniform('gap', 'id', seed=seed)} AS gap",
    )
    neighbor_pairs = _build_neighbor_pairs(counts.minority_rows(df), columns, k, recall)
    interpolated = [
        f"x[{i}] + gap * (y[{i}] - x[{i}]) AS {quote_identifier(c)}"
        for i, c in enumerate(columns)
    ]
    synthetic_df = draws.join(neighbor_pairs, "segment").selectExpr(
        KEY, LABEL, "true AS synthetic", "neighbor_id", "gap", *interpolated
    )
    return original_df.unionByName(synthetic_df)


def _build_neighbor_pairs(
    minority_df: DataFrame, columns: Sequence[str], k: int, recall: float
) -> DataFrame:
    """Pair each row's vector ``x`` with each neighbour's ``y``, numbering pairs consecutively."""
    vectors = minority_df.selectExpr(
        KEY, LABEL, f"{array(map(quote_identifier, columns))} AS x"
    )
    pairs, indexed_vectors = run_concurrently(
        minority_df.sparkSession,
        [
            partial(nearest_neighbors, minority_df, columns, k, recall),
            partial(add_row_numbers, vectors, LABEL, KEY, "place"),
        ],
    )
    # Duplicate vectors share neighbours, which can skew the join key; AQE splits skewed partitions.
    neighbor_vectors = vectors.selectExpr(f"{KEY} AS neighbor_id", "x AS y")
    vector_pairs = pairs.join(indexed_vectors, KEY).join(
        neighbor_vectors, "neighbor_id"
    )
    return with_columns(vector_pairs, {"segment": f"place * {k} + neighbor_rank - 1"})
