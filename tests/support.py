"""Shared test helpers for comparing results and injecting job failures."""

from __future__ import annotations

import itertools
import math
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_on_nth_call(target, method_name: str, call_number: int, after: bool = False):
    """Patch a method to raise ``Stopped`` from its ``call_number``-th call onwards.

    If ``after`` is true, the original method runs before the exception is raised.
    """
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) < call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, method_name, wrapper)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [
            str(value) for value in row if not isinstance(value, float | None)
        ]
        return (
            exact_values,
            [f"{value:.6e}" for value in row if isinstance(value, float)],
            str(row),
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with a relative or absolute tolerance for floats."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), (actual_row, expected_row)
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    actual_types = [DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes]
    assert actual_types == [str(dtype) for dtype in expected.types], (
        actual_types,
        expected.types,
    )
    expected_rows = expected.fetchall()
    assert expected_rows, "An empty answer would prove little."
    assert_same_rows(df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_node_output_rows(df: DataFrame, node_name: str) -> int:
    """Sum the output rows of plan nodes named ``node_name``. ``df`` must already be collected."""

    def count_rows(node) -> int:
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return count_rows(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return count_rows(node.plan())
        if node.nodeName().strip() == node_name:
            metric = (
                "pythonNumRowsReceived" if "Arrow" in node_name else "numOutputRows"
            )
            return node.metrics().apply(metric).value()
        return sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
