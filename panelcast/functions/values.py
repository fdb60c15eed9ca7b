"""Column expressions for null handling, value capping and array means."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    least,
    lit,
    nanvl,
    size,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as field access."""
    return col(quoted(name))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def cap(value: Column | str, upper_bound: float, keep_missing: bool = False) -> Column:
    """Cap values at ``upper_bound``. No lower bound is applied.

    Null and NaN are replaced with ``upper_bound``, or returned as null if ``keep_missing`` is set.
    """
    capped = least(value, lit(float(upper_bound)))
    return when(nan_to_null(value).isNotNull(), capped) if keep_missing else capped


def last_items(values: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty or contains a null."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(values))
