"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect(config={"threads": 1})
    for path in Path(data_dir).glob("*.parquet"):
        conn.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    return connect(data_dir).sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the SQL result in column names, order and types, and in rows, ignoring row order."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, False).simpleString()
    )
    assert_same_tables(df.toArrow(), expected)


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Like `assert_same_rows`, but compares column by column, which is much faster for large results."""
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if not actual_col.equals(expected_col):
            for index, values in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert _is_close(*values), (
                    actual.slice(index, 1).to_pylist(),
                    expected.slice(index, 1).to_pylist(),
                )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    return [repr(v) for v in row if not isinstance(v, float)], [
        v for v in row if isinstance(v, float)
    ]


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.items()), list(wanted.items()))
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False
