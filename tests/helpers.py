"""Order-insensitive table assertions and helpers for building test tables."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, f"SELECT * FROM ({sql})").to_pandas()


def as_tuples(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-10) -> None:
    """Assert that rows match in any order, comparing floats within an absolute or relative ``tolerance``."""
    actual = sorted(as_tuples(actual), key=_sort_key)
    expected = sorted(as_tuples(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:5]} / {expected[:5]}"

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
