"""Helpers for comparing a job's result with a DuckDB query or another result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a 1e-9 tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                np.array(actual_col.to_pylist(), object),
                np.array(expected_col.to_pylist(), object),
                name,
            )


def values(df: DataFrame, name: str, order: str = "date") -> list:
    """Collect one column as a list, sorted by the ``order`` column."""
    return [row[name] for row in df.orderBy(order).collect()]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {name: _to_sortable(table[name]) for name in table.column_names}
    exact_keys = {
        name: col for name, col in columns.items() if not pa.types.is_floating(col.type)
    }
    float_keys = {
        name: col.cast("float32")
        for name, col in columns.items()
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)


def _to_sortable(col: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_list(col.type):
        return pc.binary_join(col.cast(pa.list_(pa.string())), "|")
    return col
