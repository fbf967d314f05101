"""Read and write CSV files with headers for lossless table exchange between jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.numbers import nan_to_null
from riskframe.functions.sql import literal, quote_identifier
from riskframe.operators.frames import with_columns, with_expensive_columns
from riskframe.sources.inference import with_inferred_types
from riskframe.sources.schemas import Schema, float_columns

# Strings treated as missing in a CSV field, matching the pandas default NA values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# RFC 4180 quoting. By default, Spark escapes with a backslash and trims whitespace on write.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# If charToEscapeQuoteEscaping or lineSep is unset, the parser uses the NUL character in its place.
_STRICT_READ_OPTIONS = {
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def null_if_missing(expr: str) -> str:
    """Build a SQL expression that replaces missing-value tokens with null."""
    return f"IF({expr} IN ({', '.join(map(literal, MISSING_TOKENS))}), NULL, {expr})"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Null and NaN become empty fields."""
    normalized_df = with_columns(
        df, {name: nan_to_null(quote_identifier(name)) for name in float_columns(df)}
    )
    normalized_df.write.options(**_CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *,
    verbatim: Sequence[str] = (),
    multiline: bool = True,
    infer_undeclared: bool = False,
) -> DataFrame:
    """Read CSV files with headers, matching columns to ``schema`` by lowercase name.

    Undeclared columns remain strings unless ``infer_undeclared`` is set, which infers their types
    from all values. Missing-value tokens and unparseable numbers become null, except in the
    ``verbatim`` string columns. A record with the wrong number of fields fails the read. Pass
    ``multiline=False`` if no field contains a line break, so that Spark can split large files.
    """
    reader = spark.read.options(**_CSV_DIALECT, **_STRICT_READ_OPTIONS)
    raw_df = (
        reader.csv(path, multiLine=True, lineSep="\n")
        if multiline
        else reader.csv(path)
    )
    if raw_df.columns[-1].endswith("\r"):
        raw_df = reader.csv(path, multiLine=True, lineSep="\r\n")
    names = [name.lower() for name in raw_df.columns]
    column_exprs = {
        name: _try_cast_expr(quote_identifier(name), schema.get(name, "string"))
        for name in names
    }
    column_exprs |= {
        name: f"nvl({quote_identifier(name)}, '')" for name in names if name in verbatim
    }
    columns_to_infer = [
        name for name in names if infer_undeclared and name not in schema
    ]
    return with_inferred_types(
        with_expensive_columns(raw_df.toDF(*names), column_exprs), columns_to_infer
    )


def _try_cast_expr(expr: str, dtype: str) -> str:
    if dtype == "string":
        return null_if_missing(expr)
    if dtype == "double":
        return nan_to_null(f"try_cast({expr} AS double)")
    # Tools without nullable integers write 3 as "3.0" in columns with missing values.
    integer_expr = (
        f"IF(endswith({expr}, '.0'), substr({expr}, 1, length({expr}) - 2), {expr})"
    )
    return f"try_cast({integer_expr} AS {dtype})"
