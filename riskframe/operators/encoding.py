"""Categorical encoding for string columns.

Categorical columns can also hold free text, so their cardinality grows with the data while a few
values account for most rows. Code tables are therefore DataFrames. Only a bounded set of the most
frequent values (the head) is broadcast, which keeps hot keys out of the shuffle join for the rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import finite_or_default, parse_number
from riskframe.functions.sql import (
    array,
    literal,
    alias_expressions,
    quote_identifier,
    struct,
)
from riskframe.functions.text import standardize
from riskframe.operators.frames import aggregate, with_columns
from riskframe.operators.running import add_row_numbers
from riskframe.sources.schemas import conform_to_schema, to_ddl, string_columns
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import create_small_df

CODEBOOK_SCHEMA = {
    "column_name": "string",
    "value": "string",
    "code": "int",
    "n_rows": "bigint",
}
NULL_AS_TEXT = "nan"

# Together these limit the collected and broadcast values to 32 MiB.
MAX_HEAD_VALUES = 4096
MAX_HEAD_VALUE_BYTES = 8192


@dataclass(frozen=True)
class CodeBook:
    """A mapping from each string column's known values to zero-based integer codes.

    ``head`` holds the most frequent entries of ``table`` as column -> value -> code, and ``sizes``
    holds the number of codes in each column.
    """

    table: DataFrame
    head: Mapping[str, Mapping[str, int]]
    sizes: Mapping[str, int]

    @classmethod
    def sorted_order(cls, df: DataFrame, columns: Sequence[str]) -> CodeBook:
        """Assign codes to each column's non-null values in code-point order."""
        return cls._fit(df, columns, None)

    @classmethod
    def first_appearance(
        cls, df: DataFrame, columns: Sequence[str], key: str
    ) -> CodeBook:
        """Assign codes to non-null values by first appearance, ordering rows by unique ``key``."""
        return cls._fit(df, columns, key)

    @classmethod
    def from_lists(
        cls, spark: SparkSession, categories: Mapping[str, Sequence[str]]
    ) -> CodeBook:
        """Build a codebook where each value's code is its index in its column's list."""
        return cls._whole(
            spark, [(name, v, None) for name in categories for v in categories[name]]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CodeBook:
        """Load a codebook from a Parquet code table."""
        return cls._from_values(
            spark.read.schema(to_ddl(CODEBOOK_SCHEMA)).parquet(path), "code"
        )

    @classmethod
    def _fit(cls, df: DataFrame, columns: Sequence[str], key: str | None) -> CodeBook:
        if not columns:
            return cls.from_lists(df.sparkSession, {})
        first_key_agg = {"first_key": "min(row_key)"} if key else {}
        unpivoted_df = _cells(
            df, {name: quote_identifier(name) for name in columns}, key
        ).where("value IS NOT NULL")
        values_df = aggregate(
            unpivoted_df.groupBy("column_name", "value"),
            {"n_rows": "count(*)"} | first_key_agg,
        )
        return cls._from_values(materialize(values_df), "first_key" if key else "value")

    @classmethod
    def _from_values(cls, values_df: DataFrame, order_by: str) -> CodeBook:
        """Index distinct values on the driver if all fit in the head, otherwise on the cluster."""
        entries = _get_most_frequent(values_df)
        if len(entries) < MAX_HEAD_VALUES and all(
            entry.value is not None for entry in entries
        ):
            entries.sort(key=lambda entry: entry[order_by])
            all_entries = [
                (entry.column_name, entry.value, entry.n_rows) for entry in entries
            ]
            return cls._whole(values_df.sparkSession, all_entries)

        if order_by != "code":
            numbered_df = add_row_numbers(values_df, "column_name", order_by, "code")
            values_df = materialize(conform_to_schema(numbered_df, CODEBOOK_SCHEMA))
            entries = _get_most_frequent(values_df)
        head = {}
        for entry in sorted(entries, key=lambda entry: entry.code):
            if entry.value is not None:
                head.setdefault(entry.column_name, {})[entry.value] = entry.code
        return cls(
            values_df, head, dict(values_df.groupBy("column_name").count().collect())
        )

    @classmethod
    def _whole(cls, spark: SparkSession, entries: Sequence[tuple]) -> CodeBook:
        """Build a codebook held entirely in the head from (column, value, count) in code order."""
        head, rows, sizes = {}, [], Counter()
        for name, value, n_rows in entries:
            head.setdefault(name, {})[value] = sizes[name]
            rows.append((name, value, sizes[name], n_rows))
            sizes[name] += 1
        return cls(create_small_df(spark, rows, CODEBOOK_SCHEMA), head, sizes)

    def size(self, column: str) -> int:
        """Return the number of known values, which is also the code for unseen values."""
        return self.sizes.get(column, 0)

    def has_rare_values(self, column: str) -> bool:
        """Return whether the column has values that are not in the head."""
        return len(self.head.get(column, ())) < self.size(column)

    def listed(self, column: str, max_bytes: int) -> list[str] | None:
        """Return the column's values in code order, or None if they are too large to collect."""
        if not self.has_rare_values(column):
            return list(self.head.get(column, ()))
        column_codes_df = self.table.where(F.col("column_name") == column)
        if (
            column_codes_df.selectExpr("sum(octet_length(value) + 8)").first()[0]
            > max_bytes
        ):
            return None
        return column_codes_df.toArrow().sort_by("code")["value"].to_pylist()

    def encode(self, df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
        """Replace strings with their codes, preserving nulls. ``key`` must be unique in ``df``."""
        if not columns:
            return df
        joined_df = self._with_head_codes(df, columns)
        lookup_exprs = {name: f"_head_{i}[{i}]" for i, name in enumerate(columns)}
        if partial_lookups := {
            name: lookup_exprs[name] for name in columns if self.has_rare_values(name)
        }:
            joined_df = self._with_rare_codes(joined_df, partial_lookups, key)
            lookup_exprs |= {
                name: f"nvl({lookup_exprs[name]}, _rare[{i}])"
                for i, name in enumerate(partial_lookups)
            }
        code_exprs = {
            name: f"IF({quote_identifier(name)} IS NULL, NULL, nvl({lookup_exprs[name]}, {self.size(name)}))"
            for name in columns
        }
        return joined_df.selectExpr(
            *alias_expressions(
                {name: quote_identifier(name) for name in df.columns} | code_exprs
            )
        )

    def _with_head_codes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join each column to a shared lookup table of head codes, so it is broadcast only once."""
        heads = [self.head.get(name, {}) for name in columns]
        rows = [
            (value, [head.get(value) for head in heads])
            for value in set().union(*heads)
        ]
        schema = {"value": "string", "codes": "array<int>"}
        lookup_df = F.broadcast(create_small_df(df.sparkSession, rows, schema))
        for i, name in enumerate(columns):
            join_condition = F.expr(f"{quote_identifier(name)} = _value_{i}")
            df = df.join(
                lookup_df.toDF(f"_value_{i}", f"_head_{i}"), join_condition, "left"
            )
        return df

    def _with_rare_codes(
        self, df: DataFrame, head_codes: Mapping[str, str], key: str
    ) -> DataFrame:
        """Add codes for values missing from the head, shuffling only the rows that need them."""
        unmatched_exprs = {
            n: f"IF({code} IS NULL, {quote_identifier(n)}, NULL)"
            for n, code in head_codes.items()
        }
        all_matched = f"coalesce({', '.join(unmatched_exprs.values())}) IS NULL"
        unmatched_df = df.where(f"NOT {all_matched}")
        joined_df = _cells(unmatched_df, unmatched_exprs, key).join(
            self.table, ["column_name", "value"]
        )
        codes_expr = array(
            f"max(IF(column_name = {literal(name)}, code, NULL))"
            for name in unmatched_exprs
        )
        rare_codes_df = aggregate(
            joined_df.groupBy(F.col("row_key").alias(key)), {"_rare": codes_expr}
        )
        enriched_df = unmatched_df.join(rare_codes_df, key, "left")
        return df.where(all_matched).unionByName(enriched_df, allowMissingColumns=True)


def label_encode(df: DataFrame, key: str) -> tuple[DataFrame, CodeBook]:
    """Label-encode all string columns in sorted order, treating null as the string 'nan'."""
    columns = string_columns(df)
    filled_df = df.fillna(NULL_AS_TEXT, columns)
    codebook = CodeBook.sorted_order(filled_df, columns)
    return codebook.encode(filled_df, columns, key), codebook


def factorize(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Encode the columns in order of first appearance by ascending ``key``, with -1 for null."""
    encoded_df = CodeBook.first_appearance(df, columns, key).encode(df, columns, key)
    return encoded_df.fillna(-1, list(columns))


def one_hot(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return a sparse one-hot encoding with the active indicator for each row and column.

    Indicators are numbered by column, then by value in code-point order. Nulls set no indicator.
    """
    codebook = CodeBook.sorted_order(df, columns)
    *offsets, n_indicators = accumulate(map(codebook.size, columns), initial=0)
    encoded_df = codebook.encode(
        with_columns(df, {"_texts": array(map(quote_identifier, columns))}),
        columns,
        key,
    )

    def build_indicator_fields(i: int, name: str) -> dict[str, str]:
        return {
            "field_name": literal(name),
            "indicator_name": f"concat({literal(name)}, '_', _texts[{i}])",
            "ordinal": f"{quote_identifier(name)} + {offsets[i]}",
            "n_indicators": literal(n_indicators),
        }

    indicators = array(
        struct(build_indicator_fields(i, name)) for i, name in enumerate(columns)
    )
    return encoded_df.selectExpr(quote_identifier(key), f"inline({indicators})").where(
        "ordinal IS NOT NULL"
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], key: str
) -> tuple[DataFrame, list[str]]:
    """Convert untyped string columns to numbers. Return the result and the encoded column names.

    A column is parsed if more than half of all rows hold a number, and other values become 0.
    Otherwise it is encoded by first appearance, with null as a separate category.
    """
    number_exprs = {name: parse_number(quote_identifier(name)) for name in columns}
    numeric_flags = df.selectExpr(
        *[f"2 * count({number_exprs[name]}) > count(*)" for name in columns]
    ).first()
    encoded_columns = [
        name for name, is_numeric in zip(columns, numeric_flags) if not is_numeric
    ]
    # The prefix distinguishes null from every string, including the empty string.
    prefixed_exprs = {
        name: f"nvl(concat('=', {quote_identifier(name)}), '')"
        for name in encoded_columns
    }
    parsed_exprs = {
        name: finite_or_default(number_exprs[name], 0.0)
        for name in columns
        if name not in encoded_columns
    }
    numeric_df = factorize(
        with_columns(df, prefixed_exprs | parsed_exprs), encoded_columns, key
    )
    return (
        with_columns(
            numeric_df,
            {name: f"double({quote_identifier(name)})" for name in encoded_columns},
        ),
        encoded_columns,
    )


def category_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows and distinct raw spellings per column and standardised category."""
    unpivoted_df = _cells(df, {name: quote_identifier(name) for name in columns})
    value_counts_df = unpivoted_df.groupBy("column_name", "value").count()
    by_category = value_counts_df.groupBy(
        "column_name", F.expr(f"{standardize('value')} AS category")
    )
    return aggregate(by_category, {"n_rows": "sum(count)", "n_spellings": "count(*)"})


def _cells(
    df: DataFrame, exprs: Mapping[str, str], key: str | None = None
) -> DataFrame:
    """Unpivot named string expressions into ``row_key``, ``column_name`` and ``value``."""
    structs = array(
        struct({"column_name": literal(name), "value": exprs[name]}) for name in exprs
    )
    return df.selectExpr(
        f"{quote_identifier(key) if key else 'NULL'} AS row_key", f"inline({structs})"
    )


def _get_most_frequent(values_df: DataFrame) -> list[Row]:
    """Collect the most frequent entries for the head, replacing oversized values with null."""
    value_expr = f"IF(octet_length(value) <= {MAX_HEAD_VALUE_BYTES}, value, NULL)"
    return (
        with_columns(values_df, {"value": value_expr})
        .orderBy(F.desc("n_rows"))
        .take(MAX_HEAD_VALUES)
    )
