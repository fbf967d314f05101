"""Running totals and row numbers over groups too large for one task.

A plain window function would process a whole group in one task. Instead, rows are range-partitioned,
and each partition's running sum is offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.frames import aggregate, with_columns
from riskframe.sources.scratch import materialize

RANGE_COLUMN = "_range"


def assign_range_buckets(df: DataFrame, group: str, order: str) -> DataFrame:
    """Range-partition by ``group`` and ``order``, and add the partition ID as ``_range``."""
    partitioned_df = df.repartitionByRange(group, F.expr(order))
    return with_columns(partitioned_df, {RANGE_COLUMN: "spark_partition_id()"})


def running_sum_sql(expr: str, order: str, *partition_by: str) -> str:
    """Return SQL for a running sum including the current row. Use only on small partitions."""
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    return f"sum({expr}) OVER ({window})"


def add_running_totals(
    df: DataFrame, group: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` and ``<column>_total``. ``order`` must be unique within a group."""
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    bucketed_df = materialize(assign_range_buckets(df, group, order))
    bucket_totals = aggregate(
        bucketed_df.groupBy(group, RANGE_COLUMN),
        {name: f"sum({name})" for name in columns},
    )
    offsets = bucket_totals.selectExpr(
        group,
        RANGE_COLUMN,
        *[
            f"{running_sum_sql(name, RANGE_COLUMN, group)} - {name} AS {name}_so_far"
            for name in columns
        ],
        *[
            f"sum({name}) OVER (PARTITION BY {group}) AS {name}_total"
            for name in columns
        ],
    )
    running_sums = {
        f"{c}_so_far": f"{c}_so_far + {running_sum_sql(c, order, group, RANGE_COLUMN)}"
        for c in columns
    }
    return with_columns(
        bucketed_df.join(offsets, [group, RANGE_COLUMN]), running_sums
    ).drop(RANGE_COLUMN)


def add_row_numbers(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, in the given order."""
    counted_df = add_running_totals(
        with_columns(df, {"_one": "1"}), group, order, ["_one"]
    )
    return with_columns(counted_df, {name: "_one_so_far - 1"}).select(*df.columns, name)
