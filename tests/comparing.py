"""Table equality assertions that ignore row order and allow a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _is_close(*values, tolerance)
            for values in zip(row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {row}, wanted {expected_row} ({len(actual_rows)} rows found, {len(expected_rows)} wanted)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows found, {len(expected_rows)} wanted"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns and rows match a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        assert actual.columns == [column[0] for column in result.description]
        assert_same_rows(actual, result.fetchall())


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors do not misalign matching rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), round(value, 7)) for value in float_values
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right and type(left) is type(right)
