"""Parse raw CSV lines independently so that a malformed line does not affect other records.

The input is a DataFrame of ``line_id``, ``file_name`` and ``line_text``. Spark's ``from_csv``
repairs bad quoting and accepts many number formats, so lines are split with a regex instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.numbers import parse_number
from riskframe.functions.sql import array, case_when, literal, quote_identifier
from riskframe.operators.frames import with_columns, with_expensive_columns
from riskframe.operators.running import add_row_numbers
from riskframe.sources.csv_files import null_if_missing
from riskframe.sources.schemas import (
    CSV_LINES_SCHEMA,
    KEY,
    NEW_APPLICATION_SCHEMA,
    Schema,
)
from riskframe.sources.tables import read_table, materialize_to_parquet, write_table

LINE_ID = "line_id"
REJECTED_LINES = "rejected_lines"

BAD_QUOTING = "bad_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"

# Matches one field: quoted with inner quotes doubled, or anything up to the next comma. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def read_application_lines(
    spark: SparkSession, location: str, csv_files: str | None = None
) -> DataFrame:
    """Read raw application lines from ``csv_files`` if given, else from ``application_csv``."""
    if csv_files:
        return read_text_lines(spark, csv_files)
    return read_table(spark, location, "application_csv", CSV_LINES_SCHEMA)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, assigning ids in order of file path and position in the file."""
    order = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_name",
        "value AS line_text",
        f"{order} AS place",
        "0 AS delivery",
    )
    return add_row_numbers(lines_df, "delivery", "place", "line_id").select(
        *CSV_LINES_SCHEMA
    )


def split_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add one string column per field, and a ``reason`` that is null unless the line is malformed.

    Empty lines and headers, identified by the uppercase name of the first column, are dropped.
    Missing-value tokens become null.
    """
    records_df = lines_df.where(f"line_text != '' AND NOT {_is_header(columns[0])}")
    errors = {
        "_fields IS NULL": BAD_QUOTING,
        f"size(_fields) != {len(columns)}": WRONG_FIELD_COUNT,
    }
    fields = {
        name: null_if_missing(f"get(_fields, {i})") for i, name in enumerate(columns)
    }
    split_df = with_expensive_columns(records_df, {"_fields": _fields("line_text")})
    return with_columns(split_df, {"reason": case_when(errors), **fields}).drop(
        "_fields"
    )


def parse_untyped_records(lines_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the records that match the header as string columns, and the lowercase column names.

    The header is the first line that starts with the id column. If there is none, the columns
    default to those of ``NEW_APPLICATION_SCHEMA``.
    """
    headers_df = lines_df.where(_is_header(KEY)).selectExpr(
        LINE_ID, f"{_fields('line_text')} AS names"
    )
    (names,) = headers_df.dropna().selectExpr(f"min_by(names, {LINE_ID})").first()
    columns = [name.lower() for name in names or NEW_APPLICATION_SCHEMA]
    if len({*columns} - {*CSV_LINES_SCHEMA, "reason"}) < len(columns):
        raise ValueError(
            f"the header {','.join(names)} repeats a name or uses a reserved one"
        )
    return get_valid_records(split_lines(lines_df, columns)), columns


def parse_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Apply ``split_lines`` and cast to the schema's types. Invalid numbers also set ``reason``."""
    numeric_types = {name: dtype for name, dtype in schema.items() if dtype != "string"}
    non_null_flags = {
        "_given": array(
            f"{quote_identifier(name)} IS NOT NULL" for name in numeric_types
        )
    }
    casts = {
        name: parse_number(quote_identifier(name), dtype)
        for name, dtype in numeric_types.items()
    }
    parsed_df = with_expensive_columns(
        split_lines(lines_df, list(schema)), non_null_flags | casts
    )
    cast_errors = {
        f"_given[{i}] AND {quote_identifier(name)} IS NULL": f"{BAD_NUMBER}:{name}"
        for i, name in enumerate(numeric_types)
    }
    return with_columns(
        parsed_df, {"reason": f"nvl(reason, {case_when(cast_errors)})"}
    ).drop("_given")


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records, each with its ``line_id``."""
    return parsed_df.where("reason IS NULL").drop("file_name", "line_text", "reason")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their file name and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(*CSV_LINES_SCHEMA, "reason")


def parse_and_quarantine(lines_df: DataFrame, schema: Schema, folder: str) -> DataFrame:
    """Write malformed lines to a quarantine table in ``folder`` and return the valid records."""
    rejected_text = {"line_text": "nvl2(reason, line_text, NULL)"}
    parsed_df = materialize_to_parquet(
        with_columns(parse_lines(lines_df, schema), rejected_text), "parsed-lines"
    )
    write_table(rejected_lines(parsed_df), folder, REJECTED_LINES)
    return get_valid_records(parsed_df)


def _is_header(first_column: str) -> str:
    pattern = rf'\A("?){re.escape(first_column.upper())}\1(?:,|\z)'
    return f"rlike(line_text, {literal(pattern)})"


def _fields(line: str) -> str:
    """Build a SQL expression that splits a line into unquoted fields.

    The result is null if a quote is unclosed or a quoted field has trailing text.
    """
    line_pattern = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    field_pattern = literal(rf"\G({_FIELD}),")
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN rlike({line}, {line_pattern}) THEN transform(
            regexp_extract_all(concat({line}, ','), {field_pattern}, 1),
            field -> IF(
                startswith(field, '"'),
                replace(substr(field, 2, length(field) - 2), '""', '"'),
                field))
        END"""
