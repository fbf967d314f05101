"""Shared test helpers."""

import json
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.session import run_concurrently
from riskframe.sources.tables import create_small_df

NAN = float("nan")
INF = float("inf")


def make_df(spark, rows, **schema):
    """Create a DataFrame from literal rows. Keyword arguments map column names to types."""
    return create_small_df(spark, rows, schema)


def make_df_from_columns(spark, **columns):
    """Create a multi-partition DataFrame from NumPy arrays, one per column."""
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_tuples(df):
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_query_results(spark, queries, data_dir):
    """Run the queries concurrently and map each to its result as a pandas DataFrame.

    On test-sized data, several concurrent queries take little longer than one.
    """

    def run_query(query):
        return query(spark, data_dir).toArrow().to_pandas()

    return dict(
        zip(
            queries,
            run_concurrently(spark, [partial(run_query, query) for query in queries]),
        )
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        is_float = pa.types.is_floating(actual[name].type)
        if is_float:
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_rank_error(values, p, estimate):
    """Assert that ``estimate`` is the ``p`` quantile of ``values`` within a 0.1% rank error."""
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def read_output_table(output_dir, name):
    """Read a job's Parquet output table into pandas, without using Spark."""
    return pd.read_parquet(f"{output_dir}/{name}.parquet".removeprefix("file:"))


def read_job_report(output_dir):
    return json.loads(Path(output_dir.removeprefix("file:"), "report.json").read_text())


def derive_tables(source, target, **transforms):
    """Populate ``target`` with the tables in ``source``, applying transforms keyed by table name.

    A transform of None omits the table. Unlisted tables are symlinked. Returns the target path.
    """
    Path(target).mkdir(parents=True, exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem not in transforms:
            Path(target, path.name).symlink_to(path)
        elif transforms[path.stem]:
            pq.write_table(
                transforms[path.stem](pq.read_table(path)), Path(target, path.name)
            )
    return str(target)


def pairwise_auc(labels, scores):
    """Compute a reference ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _sort_table(table):
    """Sort by non-float columns first so that rounding error does not determine row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
