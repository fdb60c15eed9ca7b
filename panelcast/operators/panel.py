"""Deduplicate raw reports into a panel with one row per series and day.

A single series, or even a single day, can have an unbounded number of raw reports. Aggregating by
series and day keeps one entry per key regardless of report count; in a large history, non-skewed
series need only a sort. After deduplication, series length is bounded by the number of calendar
days, which makes windows and functions over a whole series safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, lit, max_by, struct

from panelcast.functions.values import column
from panelcast.operators.sizing import repartition_if_large, reduce_in_groups

SERIES_KEY = ("store_nbr", "family")
PANEL_KEY = (*SERIES_KEY, "date")


@dataclass(frozen=True)
class SeriesSpec:
    """The key, time and value columns of a time series."""

    keys: tuple[str, ...] = SERIES_KEY
    time: str = "date"
    value: str = "sales"

    def oldest_first(self) -> WindowSpec:
        """Return a window partitioned by series and ordered by time ascending."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def newest_first(self) -> WindowSpec:
        """Return a window partitioned by series and ordered by time descending."""
        return Window.partitionBy(*self.keys).orderBy(desc(self.time))

    def back(self, col_name: str, rows: int) -> Column:
        """Lag a column by ``rows`` rows within its series, giving null if no such row exists."""
        return lag(col_name, rows).over(self.oldest_first()) if rows else col(col_name)


SALES_SPEC = SeriesSpec()


def has_series_key() -> Column:
    """Return a condition that is true when both store and family are non-null."""
    return col("store_nbr").isNotNull() & col("family").isNotNull()


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, preserving nulls. Ties are assumed duplicates."""
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order) == 1:
        # Separate numeric buffers allow hash aggregation; a struct would force sort aggregation.
        agg_exprs = [max_by(column(name), order[0]).alias(name) for name in value_cols]
        return rows.groupBy(*keys).agg(*agg_exprs)
    latest_struct = max_by(struct(*map(column, value_cols)), struct(*order))
    return (
        rows.groupBy(*keys)
        .agg(latest_struct.alias("_latest"))
        .select(*keys, "_latest.*")
    )


def to_panel(reports: DataFrame) -> DataFrame:
    """Keep the report with the highest id per series and day, dropping null series keys."""
    deduplicate = partial(latest_rows, keys=PANEL_KEY, order=["id"])
    valid_reports = reports.where(has_series_key())
    return reduce_in_groups(
        valid_reports, PANEL_KEY, SERIES_KEY, deduplicate, _deduplicate_by_sorting
    )


def _deduplicate_by_sorting(reports: DataFrame) -> DataFrame:
    """Deduplicate with a sort that downstream series windows can reuse.

    Each task buffers its rows only once and needs no hash table.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("date", desc("id"))
    has_previous_row = lag(SERIES_KEY[0]).over(window).isNotNull()
    is_superseded = has_previous_row & lag("date").over(window).eqNullSafe(col("date"))
    value_cols = [column(name) for name in reports.columns if name not in PANEL_KEY]
    return (
        reports.withColumn("_kept", ~is_superseded)
        .where("_kept")
        .select(*PANEL_KEY, *value_cols)
    )


def to_audited_panel(reports: DataFrame) -> DataFrame:
    """Build the panel with per-key raw row counts, version counts and a conflicting-sales flag."""
    value_cols = ("id", "sales", "promo_lines")
    partitioned = repartition_if_large(reports.where(has_series_key()), PANEL_KEY)
    versions = partitioned.groupBy(*PANEL_KEY, *value_cols).count()
    return versions.groupBy(*PANEL_KEY).agg(
        *(max_by(name, "id").alias(name) for name in value_cols),
        F.sum("count").alias("raw_rows"),
        count("*").alias("versions"),
        coalesce(F.min("sales") < F.max("sales"), lit(False)).alias("conflicting"),
    )


def get_panel_keys(reports: DataFrame) -> DataFrame:
    """Return the distinct series and date keys, for jobs that do not need the value columns."""
    return reports.where(has_series_key()).select(*PANEL_KEY).distinct()
