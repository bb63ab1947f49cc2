"""Test helpers for comparing tables, querying DuckDB and inspecting query plans."""

import contextlib
import io
import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _close(actual_row, expected_row), f"{actual_row} is not {expected_row}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df))
    return [re.findall(r"(\w+)#\d+", columns) for columns in inputs]


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between two sets of vectors by brute force."""
    squared_dists = sum(
        (left[:, [axis]] - right[:, axis]) ** 2 for axis in range(left.shape[1])
    )
    return np.sqrt(squared_dists)


def _column_types(table: pa.Table) -> list[tuple]:
    def format_type(dtype: pa.DataType) -> str:
        return f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (1, value)


def _close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
