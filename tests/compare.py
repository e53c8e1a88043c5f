"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(query, data_dir))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).removeprefix("large_"))
        for column in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a key that compares floats last, rounded so numerical error can't affect the order."""
    non_float_keys = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_keys, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
