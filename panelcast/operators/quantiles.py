"""Quantiles and box plot statistics for groups of any size.

These functions scan their input more than once, so materialize expensive inputs first.
Rows with a null value or grouping key are dropped. Without ``by``, all rows form one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from panelcast.operators.columns import explode_records
from panelcast.operators.joins import join_lookup
from panelcast.sources.files import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def approx_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    fractions: Mapping[str, float] = QUARTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles per group, returning ``row_count`` and one column per fraction.

    Uses a bounded-size sketch. Each estimate is a value from the group, with a relative rank error
    of at most about ``1 / accuracy``.
    """
    sketch = percentile_approx(value, list(fractions.values()), accuracy)
    stats = (
        df.dropna(subset=[*by, value])
        .groupBy(*by)
        .agg(count("*").alias("row_count"), sketch.alias("_quantiles"))
    )
    quantile_cols = [
        col("_quantiles")[i].alias(name) for i, name in enumerate(fractions)
    ]
    return stats.select(*by, "row_count", *quantile_cols)


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    fractions: Mapping[str, float] = QUARTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, with one column per fraction.

    Spark's ``percentile`` collects an entire group in one task. Instead, a sketch first bounds each
    quantile to within one rank. A second pass keeps the distinct values within the bounds (a small
    multiple of ``1 / accuracy`` of the group) and aggregates the values on either side to a count,
    minimum and maximum. The result does not depend on ``accuracy``.
    """
    margin = 2 / accuracy
    bound_fractions = {}
    for name, fraction in fractions.items():
        bound_fractions[f"_below_{name}"] = max(fraction - margin, 0.0)
        bound_fractions[f"_above_{name}"] = min(fraction + margin, 1.0)
    values = df.select(*by, value).dropna()
    bounds = explode_records(
        {
            "_fraction": fraction,
            "_low": col(f"_below_{name}"),
            "_high": col(f"_above_{name}"),
        }
        for name, fraction in fractions.items()
    )
    estimates = approx_quantiles(values, value, by, bound_fractions, accuracy)
    bucket = (
        when(col(value) < col("_low"), float("-inf"))
        .when(col(value) > col("_high"), float("inf"))
        .otherwise(col(value))
    )
    bucket_stats = (
        join_group_stats(values, estimates, by)
        .select(*by, value, bounds)
        .groupBy(*by, "_fraction", bucket.alias("_step"))
        .agg(
            count("*").alias("_size"),
            F.min(value).alias("_min"),
            F.max(value).alias("_max"),
        )
    )
    window = Window.partitionBy(*by, "_fraction")
    ranked = bucket_stats.withColumns(
        {
            "_last_rank": F.sum("_size").over(window.orderBy("_step")) - 1,
            "_position": (F.sum("_size").over(window) - 1) * col("_fraction"),
        }
    )
    return ranked.groupBy(*by).agg(
        *(
            _interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )


def join_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each group's statistics onto the rows of that group.

    The statistics are materialized first: a sketch may give a different result if Spark recomputes
    it after losing an executor, and all rows in a group must see the same values.
    """
    stats = materialize(stats)
    if by:
        return join_lookup(df, stats, by)
    with_stats = df.withColumn("_figures", stats.select(struct("*")).scalar())
    return with_stats.select("*", "_figures.*").drop("_figures")


def outlier_side(value: str) -> Column:
    """Return ``low`` or ``high`` for a value outside its row's IQR fences, otherwise null."""
    margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_low = col(value) < col("q1") - margin
    is_high = col(value) > col("q3") + margin
    return when(is_low, "low").when(is_high, "high")


def compute_boxplot_stats(
    df: DataFrame, value: str, quartiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Extend exact or approximate quartiles with the row count, whiskers and outlier count.

    Each whisker extends to the most extreme value within the fences and never ends inside the box.
    """
    values = df.select(*by, value).dropna()
    inlier = when(outlier_side(value).isNull(), col(value))
    return (
        join_group_stats(values, quartiles.select(*by, *QUARTILES), by)
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(least(inlier, "q1")).alias("whisker_low"),
            F.max(greatest(inlier, "q3")).alias("whisker_high"),
            count(outlier_side(value)).alias("outliers"),
        )
    )


def _interpolate_quantile(fraction: float) -> Column:
    """Aggregate ranked buckets to a quantile, interpolating between the two nearest ranks."""
    position = when(col("_fraction") == fraction, col("_position"))
    lower = F.max(_value_at_rank(floor(position)))
    upper = F.max(_value_at_rank(ceil(position)))
    return lower + (upper - lower) * F.max(position - floor(position))


def _value_at_rank(rank: Column) -> Column:
    """Return the value at ``rank`` if it falls within the row's bucket, otherwise null."""
    first_rank = col("_last_rank") - col("_size") + 1
    last_rank = col("_last_rank")
    value = (
        when(rank == first_rank, col("_min"))
        .when((rank == last_rank) | (col("_min") == col("_max")), col("_max"))
        .otherwise(
            raise_error("a quantile lies outside the bracket that its sketch promised")
        )
    )
    return when(rank.between(first_rank, last_rank), value)
