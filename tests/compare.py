"""Helpers for normalizing results and comparing them against DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillhouse.feeds import FEEDS


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for feed in FEEDS:
        for table in (feed.raw_table, feed.file_table):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the schema and rows match the DuckDB query, ignoring row order and with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        actual, expected = result_df.toArrow(), connection.sql(sql).to_arrow_table()
    actual_columns, expected_columns = (
        [(c.name, c.type) for c in table.schema] for table in (actual, expected)
    )
    assert actual_columns == expected_columns, (actual_columns, expected_columns)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_columns = sorted(actual.schema, key=lambda column: column.type == pa.float64())
    sort_keys = [(column.name, "ascending") for column in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in sort_columns:
        if not actual[column.name].equals(expected[column.name]):
            expected_values = expected[column.name].to_pylist()
            if column.type == pa.float64():
                expected_values = pytest.approx(expected_values, rel=1e-12, abs=1e-12)
            assert actual[column.name].to_pylist() == expected_values, column.name


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples sorted in ascending order, nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def snapshot_data_files(
    folder: Path | str, pattern: str = "*.parquet"
) -> set[tuple[Path, int]]:
    """Return the path and modification time of each data file under a local directory."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(str(folder).removeprefix("file:")).rglob(pattern)
    }
