"""Helpers for comparing a job's result with its DuckDB query over the same data folder."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str):
    """Open an isolated in-memory DuckDB connection with one view per table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the query, ignoring row order."""
    expected = connect(data_dir).sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    extra = sorted((actual - expected).elements(), key=_round_floats)
    missing = sorted((expected - actual).elements(), key=_round_floats)
    message = f"{len(extra)} extra, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_hashable(row) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _round_floats(row: tuple) -> list[str]:
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other
