"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps as naive UTC datetimes."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows(side) if isinstance(side, DataFrame) else side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        is_equal = (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        )
        assert (
            is_equal
        ), f"got {got}, expected {wanted} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(column.cast(_normalize_type(column.type)).to_pylist() for column in table)
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
