"""Helpers for building test tables and comparing results."""

import importlib
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from duecourse.schema import to_ddl
from duecourse.sources.tables import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def make_arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, columns, rows):
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def write_tables(data_dir, **rows_by_table):
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(name)
        return pa.table(conn.sql(query))


def get_reference_sql(job):
    """Return a job's DuckDB query from its sibling ``_sql`` module, or None if it has none."""
    module = importlib.import_module(f"{job.__module__}_sql")
    return getattr(module, f"{job.__name__.upper()}_SQL", None)


def sorted_rows(table, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls last."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared using ``tolerance`` as both the relative and absolute tolerance.
    """
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    for actual_row, expected_row in zip(
        sorted_rows(actual, *sort_columns), sorted_rows(expected, *sort_columns)
    ):
        for name, a, b in zip(sort_columns, actual_row, expected_row):
            is_equal = a == b or (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            )
            assert is_equal, f"{name}: {a!r} instead of {b!r} in {expected_row[:6]}"


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(path):
    """Map each file under ``path`` to its modification time, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


@contextmanager
def setting(spark, name, value):
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)
