"""Standard scaling of columns to mean 0 and population standard deviation 1."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.numbers import finite_or_default
from riskframe.functions.sql import literal, quote_identifier
from riskframe.operators.frames import aggregate, with_columns
from riskframe.operators.ranks import unpivot_to_series
from riskframe.sources.schemas import to_ddl
from riskframe.sources.tables import create_small_df

SCALE_SCHEMA = {"feature": "string", "scale_mean": "double", "scale_std": "double"}


class Scale(NamedTuple):
    """Scaling parameters for one column. The defaults leave values unchanged."""

    mean: float = 0.0
    std: float = 1.0

    def sql(self, expr: str) -> str:
        """Return SQL that standardises ``expr``."""
        return f"({expr} - {literal(self.mean)}) / {literal(self.std)}"


def zero_gaps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing null, NaN and infinite values with 0."""
    return with_columns(
        df, {name: finite_or_default(quote_identifier(name), 0.0) for name in columns}
    )


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit scaling parameters in one pass. Constant columns are only centred, to exactly 0.

    MLlib's ``StandardScaler`` is not equivalent: it uses the sample standard deviation.
    """
    # Floating-point error from merging partitions can give a constant column a tiny nonzero
    # standard deviation, so detect constants by comparing min and max.
    std = "IF(min(value) = max(value), 0D, stddev_pop(value))"
    agg_exprs = {"mean": "avg(value)", "std": std, "least": "min(value)"}
    stats_df = aggregate(
        unpivot_to_series(df, map(quote_identifier, columns)).groupBy("series"),
        agg_exprs,
    )
    scales = dict.fromkeys(columns, Scale())
    for column_index, mean, std, min_value in stats_df.collect():
        scales[columns[column_index]] = (
            Scale(mean, std) if std else Scale(min_value or 0.0)
        )
    return scales


def apply_scales(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Standardise the fitted columns that are present in ``df``."""
    columns = [name for name in df.columns if name in scales]
    return with_columns(
        df, {name: scales[name].sql(quote_identifier(name)) for name in columns}
    )


def save_scales(spark: SparkSession, scales: Mapping[str, Scale], path: str) -> None:
    """Write the scaling parameters to Parquet for reuse on new data."""
    rows = [(name, *scale) for name, scale in scales.items()]
    create_small_df(spark, rows, SCALE_SCHEMA).coalesce(1).write.parquet(path)


def load_scales(spark: SparkSession, path: str) -> dict[str, Scale]:
    """Load the scaling parameters written by ``save_scales``."""
    rows = spark.read.schema(to_ddl(SCALE_SCHEMA)).parquet(path).collect()
    return {name: Scale(mean, std) for name, mean, std in rows}
