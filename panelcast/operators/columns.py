"""Select, rename, filter and union helpers, with validation where Spark would fail silently."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from panelcast.errors import InputError
from panelcast.functions.values import quoted


def require_columns(
    rows: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``InputError`` listing any required columns that are missing."""
    columns = rows.columns
    missing = [name for name in names if name not in columns]
    if missing:
        raise InputError(f"{table_name} lacks the columns {missing}; it has {columns}")


def rename_by_position(
    rows: DataFrame, names: Sequence[str], table_name: str = "the table"
) -> DataFrame:
    """Rename all columns by position, raising ``InputError`` if the column count differs."""
    if len(rows.columns) != len(names):
        raise InputError(
            f"{table_name} must have {len(names)} columns; it has {rows.columns}"
        )
    return rows.toDF(*names)


def drop_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising on unknown names since a typo could leak a label into the features."""
    require_columns(rows, names)
    return rows.drop(*names)


def move_to_front(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    other_cols = [name for name in rows.columns if name not in names]
    return rows.selectExpr(*map(quoted, [*names, *other_cols]))


def move_to_end(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the given columns to the end, preserving the order of the rest."""
    other_cols = [name for name in rows.columns if name not in names]
    return rows.selectExpr(*map(quoted, [*other_cols, *names]))


def add_constants(rows: DataFrame, **values: Any) -> DataFrame:
    """Add a literal column for each keyword argument, such as a flag or a placeholder."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def filter_on_date(rows: DataFrame, day: date, date_col: str = "date") -> DataFrame:
    """Return the rows dated on ``day``."""
    return rows.where(col(date_col) == day)


def filter_after_date(rows: DataFrame, day: date, date_col: str = "date") -> DataFrame:
    """Return the rows dated strictly after ``day``."""
    return rows.where(col(date_col) > day)


def filter_through_date(
    rows: DataFrame, day: date, date_col: str = "date"
) -> DataFrame:
    """Return the rows dated on or before ``day``."""
    return rows.where(col(date_col) <= day)


def head(rows: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ``order``, using a per-partition top-N, not a full sort."""
    return rows.orderBy(*order).limit(n)


def tail(rows: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the last ``n`` rows by ``order``, sorted ascending."""
    return rows.orderBy(*map(desc, order)).limit(n).orderBy(*order)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator column for ``select`` that explodes each row into one row per record.

    All records must map the same column names to expressions or literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
