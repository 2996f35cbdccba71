"""Test helpers for comparing results and inspecting query plans."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from goalsheet.sources.schemas import TABLE_SCHEMAS


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a query against a data directory's tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def played(data_dir: str) -> list[dict]:
    """Return a data directory's played matches, deduplicated by ID, for brute-force checks."""
    rows = {
        row["id"]: row
        for row in run_duckdb_query(data_dir, "FROM match_results").to_pylist()
    }
    columns = (
        "id",
        "league",
        "season",
        "date",
        "home",
        "away",
        "home_goal",
        "away_goal",
    )
    matches = [dict(zip(columns, row.values())) for row in rows.values()]
    return [
        match
        for match in matches
        if None
        not in (match["home"], match["away"], match["home_goal"], match["away_goal"])
        and match["home"] != match["away"]
        and min(match["home_goal"], match["away_goal"]) >= 0
    ]


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered_by: tuple = ()
) -> None:
    """Assert that columns, types and rows match, comparing doubles to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in ordered_by:
        assert actual[name].equals(expected[name]), f"not in order of {name}"

    exact_cols = [
        f.name
        for f in actual.schema
        if f.type != pa.float64() and f.type.num_fields == 0
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert actual_row[field.name] == expected_row[field.name], (
                    actual_row,
                    expected_row,
                )


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow, marking list elements nullable to match DuckDB."""
    table = df.toArrow()
    types = [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_rows_close(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to eleven significant digits."""
    assert rows(df) == [
        tuple(pytest.approx(v, rel=1e-11) if isinstance(v, float) else v for v in row)
        for row in sorted(expected)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
