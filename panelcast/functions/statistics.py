"""Aggregate expressions. All of them support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def pearson_corr(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant.

    Constant columns are detected by comparing min and max, because floating-point error can leave
    a variance merged across partitions slightly above zero and produce a spurious correlation.
    """
    both_not_null = left.isNotNull() & right.isNotNull()
    left = when(both_not_null, left)
    right = when(both_not_null, right)
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))


def mean_squared_error(error: Column) -> Column:
    """Compute the mean squared error (MSE)."""
    return avg(error * error)


def root_mean_squared_error(error: Column) -> Column:
    """Compute the root mean squared error (RMSE)."""
    return sqrt(mean_squared_error(error))


def estimate_distinct(*columns: Column | str, precision: int = 14) -> Column:
    """Estimate the number of distinct value combinations with a HyperLogLog sketch.

    The sketch has ``2 ** precision`` registers; the default has a standard error under 1%.
    """
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), precision))
