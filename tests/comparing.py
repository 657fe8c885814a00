"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a data directory and return the column names and rows."""
    with duckdb.connect() as conn:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has none.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples of native Python values."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    approx_cols = {
        i
        for row in actual_rows
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }

    def sort_key(row: Sequence) -> tuple:
        exact = [repr(value) for i, value in enumerate(row) if i not in approx_cols]
        rounded = [
            f"{row[i]:.4f}"
            for i in sorted(approx_cols)
            if isinstance(row[i], (int, float))
        ]
        return exact, rounded

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.700} differs from {expected_row!r:.700}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
