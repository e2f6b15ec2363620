"""Test helpers for comparing results with expected rows and temporarily overriding Spark config."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from chargeloom.sources.tables import SCHEMAS
from tests.brute_force.base import table

_RESULT_COLUMNS_PATH = Path(__file__).parents[1] / "docs/result_columns.txt"
RESULT_COLUMNS = dict(
    line.split(": ") for line in _RESULT_COLUMNS_PATH.read_text().splitlines()
)


def collect_rows(df):
    """Collect a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    return _arrow_to_tuples(df.toArrow() if isinstance(df, DataFrame) else df)


def arrow_to_records(arrow_table):
    """Convert an Arrow table to a list of Rows with named fields."""
    return [Row(**values) for values in arrow_table.to_pylist()]


def assert_same_rows(df, expected):
    """Assert rows match in any order, including duplicates; floats use 1e-9 relative tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, rows), key=_row_sort_key)
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
    assert len(actual_rows) == len(expected_rows)


def assert_documented_columns(query_name, df):
    """Assert that column names, order and types match the query's documented schema, if any."""
    if query_name in RESULT_COLUMNS:
        expected_schema = StructType.fromDDL(RESULT_COLUMNS[query_name])
        assert df.schema.simpleString() == expected_schema.simpleString()


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert df.schema.names == expected.column_names
    assert_same_rows(df, _arrow_to_tuples(expected))


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_files(folder, contents):
    """Write text or bytes to paths relative to ``folder``, and return the folder as a string."""
    for name, content in contents.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def unpack_deliveries(data_dir, folder):
    """Reconstruct the landed files from the input tables and write them under ``folder``."""
    contents = defaultdict(bytes)
    for line in sorted(table(data_dir, "file_lines"), key=lambda line: line["line_no"]):
        contents[line["file_id"]] += line["line_bytes"] + b"\n"
    files = {
        f"{file['folder']}/{file['file_name']}": contents[file["file_id"]]
        for file in table(data_dir, "landed_files")
    }
    return write_files(folder, files)


def _arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _normalize_row(row):
    return [
        f"@{value.timestamp()}" if isinstance(value, datetime) else value
        for value in row
    ]


def _row_sort_key(row):
    non_floats = (value for value in row if not isinstance(value, float))
    exact_values = [
        value.normalize() if isinstance(value, Decimal) else value
        for value in non_floats
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]
