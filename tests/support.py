"""Helpers for building small test tables and comparing results."""

import csv
import io
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from reelmill.plans.cleaning import clean_catalog, filter_types
from reelmill.runtime.filesystem import HadoopPath
from reelmill.runtime.scratch import scratch_folder
from reelmill.sources.tables import SCHEMAS, table_path

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(
        arrow_table(SCHEMAS.get(schema, schema), rows), SCHEMAS.get(schema, schema)
    )


def shows_with_casts(spark, casts):
    """Build a cleaned catalog with one movie per cast. Each cast is a list of names or None."""
    rows = [
        {
            "show_id": f"s{i}",
            "type": "Movie",
            "cast_list": None if cast is None else ", ".join(cast),
        }
        for i, cast in enumerate(casts)
    ]
    return filter_types(clean_catalog(frame(spark, "titles", rows)))


def write_tables(data_dir, **rows_by_table):
    """Write every table in ``SCHEMAS`` as Parquet, empty if no rows are given, and return the directory."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def csv_text(records, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    return buffer.getvalue()


def evaluate(spark, column_fn, inputs):
    """Apply a column function to the input strings and return the results in order."""
    df = frame(spark, "text string", [(text,) for text in inputs])
    return [row[0] for row in df.select(column_fn("text")).collect()]


def as_multiset(result):
    """Convert a DataFrame or an iterable of rows to a multiset for order-insensitive comparison."""
    return Counter(
        map(tuple, result.collect() if hasattr(result, "collect") else result)
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same column names, types and rows, with a tolerance for doubles."""
    assert _column_types(actual) == _column_types(expected)
    actual_rows, expected_rows = (
        [list(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == [
            pytest.approx(cell, rel=1e-9, abs=1e-7) if isinstance(cell, float) else cell
            for cell in expected_row
        ]


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def list_scratch_tables(spark):
    """Return the names of the scratch tables that currently exist."""
    return set(
        HadoopPath(
            spark, scratch_folder(spark, "unused").rpartition("/")[0]
        ).child_names()
    )


def physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@contextmanager
def session_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _column_types(table):
    relation = duckdb.from_arrow(table)
    return list(zip(relation.columns, map(str, relation.types), strict=True))


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]
