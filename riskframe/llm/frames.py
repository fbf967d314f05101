"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sql import quote_identifier
from riskframe.llm.kernels.ragged import slice_batch
from riskframe.operators.frames import aggregate
from riskframe.sources.tables import materialize_to_parquet

Model = TypeVar("Model")

N_SALTS = 64
# Join key for attaching results that depend only on the text to their rows, even when ids are null
# or duplicated. It includes the id so that duplicate texts do not skew the partitions.
TEXT_KEY = "struct(doc_id AS id, xxhash64(text) AS text_hash)"


def broadcast(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size to the executors, including its class definitions."""
    return spark.sparkContext.broadcast(_PicklableModel(cloudpickle.dumps(model)))


class _PicklableModel(NamedTuple):
    """Wrapper that unpickles as the model. Spark's broadcast only pickles classes by reference."""

    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to Parquet with a ``_row`` id that is unique even for duplicate rows."""
    return materialize_to_parquet(
        df.selectExpr("*", "monotonically_increasing_id() AS _row"), name
    )


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns`` followed by the columns that ``batch_fn`` derives from ``text``.

    ``batch_fn`` receives whole texts a few megabytes at a time, so task memory scales with the
    longest text rather than the partition. A derived column replaces a kept one of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(derived_schema).types
    passthrough = [
        name for name in keep_columns if name.lower() not in derived_schema.names
    ]
    input_df = df.selectExpr(
        *[quote_identifier(name) for name in passthrough if name != "text"],
        "string(text) AS text",
    )
    output_schema = StructType(
        [*(input_df.schema[name] for name in passthrough), *derived_schema]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, "text"):
                columns = map(pa.array, batch_fn(chunk["text"]), arrow_types)
                yield pa.record_batch(
                    [*chunk.select(passthrough).columns, *columns], output_schema.names
                )

    return input_df.mapInArrow(map_batches, output_schema)


def with_group_aggregates(
    df: DataFrame,
    group_key: str,
    salt_column: str,
    agg_exprs: Mapping[str, str],
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never shuffles a whole group to one task: groups are
    pre-aggregated, then joined back to rows salted by ``salt_column``. ``df`` is read twice.
    """
    groups = aggregate(
        df.groupBy(group_key), {**agg_exprs, "_salts": _salt_bitmask(salt_column)}
    )
    return _salted_join(df, groups.where(having), group_key, salt_column)


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Inner join with salting to handle arbitrary key skew in ``skewed_df``, which is read twice.

    Its rows are salted by ``salt_column``; ``lookup_df`` rows are replicated only to salts in use.
    """
    salt_masks = aggregate(
        skewed_df.groupBy(join_key), {"_salts": _salt_bitmask(salt_column)}
    )
    return _salted_join(
        skewed_df, salt_masks.join(lookup_df, join_key), join_key, salt_column
    )


def _salt(salt_column: str) -> str:
    return f"int(pmod(xxhash64('salt', {salt_column}), {N_SALTS}))"


def _salt_bitmask(salt_column: str) -> str:
    return f"bit_or(shiftleft(1L, {_salt(salt_column)}))"


def _salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {N_SALTS - 1})) AS _salt"
    )
    replicated = replicated.where("getbit(_salts, _salt) = 1").drop("_salts")
    salted = skewed_df.selectExpr("*", f"{_salt(salt_column)} AS _salt")
    return salted.join(replicated, [join_key, "_salt"]).drop("_salt")
