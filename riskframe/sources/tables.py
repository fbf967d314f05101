"""Table I/O for ``<name>.parquet``, ``<name>.csv`` or a Parquet directory ``<name>``."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from riskframe.functions.sql import quote_identifier
from riskframe.operators.frames import with_expensive_columns
from riskframe.session import run_concurrently
from riskframe.sources import files, schemas
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.schemas import KEY, LABEL, Schema
from riskframe.sources.scratch import new_scratch_dir
from riskframe.sources.versions import get_current_version

FINAL_TABLE_NAME = "application_final"
FILE_FORMATS = ("csv", "parquet")


def find_table(spark: SparkSession, location: str, name: str) -> str:
    """Return a table's path in an unversioned directory or in a job's current output version."""
    folder = get_current_version(spark, location)
    for suffix in (".parquet", ".csv", ""):
        if files.exists(spark, f"{folder}/{name}{suffix}"):
            return f"{folder}/{name}{suffix}"
    raise FileNotFoundError(f"no table {name} in {folder}")


def has_table(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether ``find_table`` can resolve the table."""
    try:
        return bool(find_table(spark, location, name))
    except FileNotFoundError:
        return False


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: Schema,
    optional: Collection[str] = (),
    **csv_options,
) -> DataFrame:
    """Read a table and cast it to the schema. Fails if a column not in ``optional`` is missing."""
    path = find_table(spark, location, name)
    if path.endswith(".csv"):
        df = read_csv(spark, path, schema, **csv_options)
    else:
        df = _read_parquet(spark, path)
    actual_types = dict(df.dtypes)
    missing_columns = [
        column
        for column in schema
        if column not in actual_types and column not in optional
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    columns_to_cast = [
        column
        for column, dtype in actual_types.items()
        if schema.get(column, dtype) != dtype
    ]
    casts = {
        column: f"CAST({quote_identifier(column)} AS {schema[column]})"
        for column in columns_to_cast
    }
    return with_expensive_columns(df, casts) if casts else df


def write_table(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> None:
    """Write a new table that ``read_table`` can load, as Parquet or as CSV with a header."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    path = f"{folder}/{name}.{file_format}"
    if file_format == "csv":
        write_csv(df, path)
    else:
        df.write.parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write several new Parquet tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, [partial(write_table, df, folder, name) for name, df in tables.items()]
    )


def write_and_reload_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    write_table(df, folder, name)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    Unlike a checkpoint, this allows column pruning in downstream reads.
    """
    return write_and_reload_table(
        df, new_scratch_dir(df.sparkSession, purpose), purpose
    )


def read_source(
    spark: SparkSession, location: str, name: str, multiline: bool = True
) -> DataFrame:
    """Read one of the five raw sources uncleaned, inferring the types of undeclared CSV columns.

    ``multiline=False`` makes large files splittable but requires that no CSV field contains a line
    break. A source without string columns is always read that way.
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    options = {
        "multiline": multiline and "string" in schema.values(),
        "infer_undeclared": True,
    }
    return read_table(
        spark, location, name, schema, schemas.OPTIONAL_COLUMNS, **options
    )


def read_sources(
    spark: SparkSession,
    location: str,
    names: Collection[str] = tuple(schemas.SOURCE_SCHEMAS),
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Read the raw sources into a dict keyed by name, listing their files concurrently."""
    readers = [partial(read_source, spark, location, name, multiline) for name in names]
    return dict(zip(names, run_concurrently(spark, readers)))


def read_applications(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read one uncleaned row per application, with its id and ``columns`` (all by default).

    Rows sharing an id are exact duplicates, so deduplication only needs the selected columns.
    """
    name = schemas.APPLICATIONS_TABLE
    if columns is None:
        df = read_source(spark, location, name)
    else:
        read_schema = {
            column: schemas.SOURCE_SCHEMAS[name][column] for column in (KEY, *columns)
        }
        df = read_table(spark, location, name, read_schema, optional)
        df = df.selectExpr(*[column for column in read_schema if column in df.columns])
    return df.where(f"{KEY} IS NOT NULL").distinct()


def read_labelled_applications(
    spark: SparkSession, location: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the labelled applications, with their id, target and ``columns`` (all by default)."""
    selected_columns = None if columns is None else [LABEL, *columns]
    return filter_labelled(read_applications(spark, location, selected_columns))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose target is 0 or 1."""
    return ensure_label_column(df).where(f"{LABEL} IN (0, 1)")


def ensure_label_column(df: DataFrame) -> DataFrame:
    """Add an all-null target column if the DataFrame does not have one."""
    return df if LABEL in df.columns else df.selectExpr("*", f"int(NULL) AS {LABEL}")


def read_final_table(
    spark: SparkSession, location: str, extra_schema: Schema | None = None
) -> DataFrame:
    """Read the training table written by the feature job. Only the id column is required.

    ``extra_schema`` declares additional columns that the table may contain.
    """
    schema = {**(extra_schema or {}), **schemas.FINAL_TABLE_SCHEMA}
    verbatim_columns = schemas.CATEGORICAL_COLUMNS
    return read_table(
        spark,
        location,
        FINAL_TABLE_NAME,
        schema,
        {*schema} - {KEY},
        verbatim=verbatim_columns,
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table and lowercase its column names."""
    df = spark.read.parquet(path)
    lowercase_schema = StructType(
        [StructField(field.name.lower(), field.dataType) for field in df.schema]
    )
    return (
        df
        if lowercase_schema.names == df.columns
        else spark.read.schema(lowercase_schema).parquet(path)
    )
