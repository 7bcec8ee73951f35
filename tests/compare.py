"""Helpers that compare results as multisets to catch missing or duplicate rows regardless of order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tidemark.sources.tables import SCHEMAS


def row_counter(df: DataFrame, *columns: str) -> Counter:
    """Collect a small DataFrame into a multiset of row tuples, optionally selecting only `columns`."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the feeds in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result. Floats use a tolerance, as summation order may differ."""
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_values, expected_values = (
            actual[field.name].to_pylist(),
            expected[field.name].to_pylist(),
        )
        mismatches = [
            (left, right)
            for left, right in zip(actual_values, expected_values)
            if left != right
        ]
        if pa.types.is_floating(field.type):
            mismatches = [
                pair
                for pair in mismatches
                if pair[0] != pytest.approx(pair[1], rel=1e-12, abs=1e-9)
            ]
        assert (
            not mismatches
        ), f"{field.name} differs in {len(mismatches)} rows, first {mismatches[0]}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to microseconds to avoid out-of-range years, then sort by the non-float columns."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
    )
