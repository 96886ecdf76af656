"""Helpers for comparing a job's output with the result of its reference SQL definition."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_sql_definition
from tallyhouse.sources.layouts import FEEDS


def connect_duckdb(
    data_dir: str, feed_filter: str = "true"
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per input table, applying ``feed_filter`` to the feed tables."""
    connection = duckdb.connect()
    feed_tables = {feed.table for feed in FEEDS}
    for path in Path(data_dir).glob("*.parquet"):
        table = path.stem
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{files}' WHERE {feed_filter if table in feed_tables else 'true'}"
        )
    return connection


def run_reference_query(job: str, data_dir: str, feed_filter: str = "true") -> pa.Table:
    return (
        connect_duckdb(data_dir, feed_filter)
        .sql(build_sql_definition(job))
        .to_arrow_table()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floating-point values have a tolerance."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(~_values_match(actual[name], expected[name]))
        if len(mismatch_indices):
            actual_row, expected_row = (
                table.take(mismatch_indices[:1]).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {len(mismatch_indices)} rows, first in {actual_row} instead of {expected_row}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(
        zip(*df.select(*columns or df.columns).toArrow().to_pydict().values())
    )
