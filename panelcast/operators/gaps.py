"""Detect and fill gaps in daily time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    last,
    lead,
    lit,
    sequence,
    when,
)

from panelcast.operators.panel import SALES_SPEC, SeriesSpec


def date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str = "date"
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the span starts on {start_date}, after its end on {end_date}"
        )
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_col)
    )


def find_gaps(panel: DataFrame, series: SeriesSpec = SALES_SPEC) -> DataFrame:
    """Return one row per range of missing dates between consecutive rows of a series."""
    next_date = lead(series.time).over(series.oldest_first())
    gaps = panel.withColumn("_next", next_date).select(
        *series.keys,
        date_add(series.time, 1).alias("gap_start"),
        date_sub("_next", 1).alias("gap_end"),
        (datediff("_next", series.time) - 1).alias("missing_days"),
    )
    return gaps.where(col("missing_days") > 0)


def densify(panel: DataFrame, series: SeriesSpec = SALES_SPEC) -> DataFrame:
    """Return a row for every day in each series' date range, with null values for missing days.

    Each row is exploded over the gap that follows it, which avoids joining to a date spine.
    """
    row_date = col(series.time)
    end_date = coalesce(
        date_sub(lead(row_date).over(series.oldest_first()), 1), row_date
    )
    exploded = panel.withColumn("_until", end_date).withColumn(
        "_day", explode(sequence(row_date, col("_until")))
    )
    value = when(col("_day") == row_date, col(series.value))
    return exploded.select(
        *series.keys, col("_day").alias(series.time), value.alias(series.value)
    )


def fill_gaps(
    df: DataFrame, output_col: str, series: SeriesSpec = SALES_SPEC
) -> DataFrame:
    """Add four columns that impute a series' nulls, leaving non-null values unchanged.

    ``forward_fill`` and ``backward_fill`` are the nearest non-null values before and after the row.
    ``midpoint_fill`` is their mean, which is constant within a gap. ``output_col`` is the midpoint,
    falling back to whichever fill is available at the start or end of the series.
    """
    last_non_null = last(series.value, ignorenulls=True)
    forward = col("forward_fill")
    backward = col("backward_fill")
    midpoint = coalesce(series.value, (forward + backward) / 2)
    # A reverse-ordered window runs in linear time; a forward-looking frame is rescanned per row.
    return df.withColumns(
        {
            "forward_fill": last_non_null.over(series.oldest_first()),
            "backward_fill": last_non_null.over(series.newest_first()),
        }
    ).withColumns(
        {"midpoint_fill": midpoint, output_col: coalesce(midpoint, forward, backward)}
    )
