"""Lags and rolling statistics within each series of a panel.

These features share one window spec, so any combination of them costs one shuffle and one sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    isnan,
    lit,
    sort_array,
    try_element_at,
    unix_date,
    when,
)

from panelcast.functions.values import array_mean, last_items
from panelcast.operators.panel import SALES_SPEC, SeriesSpec
from panelcast.settings import Settings

DAYS_PER_WEEK = 7


def rolling(
    agg_fn: Callable[[str], Column],
    size: int,
    include_current: bool = True,
    series: SeriesSpec = SALES_SPEC,
) -> Column:
    """Apply an aggregate, such as ``F.stddev``, over a rolling window of ``size`` rows.

    The result is null unless the window contains ``size`` non-null values. If ``include_current``
    is false, the frame ends at the previous row.
    """
    end = 0 if include_current else -1
    frame = series.oldest_first().rowsBetween(end - size + 1, end)
    return when(
        count(series.value).over(frame) == size, agg_fn(series.value).over(frame)
    )


def add_rolling_medians(
    panel: DataFrame, window_sizes: Mapping[str, int], series: SeriesSpec = SALES_SPEC
) -> DataFrame:
    """Add an exact rolling median per name and window size; null if any row or value is missing.

    Spark would recompute a sliding percentile from scratch for every row. Instead, the values are
    collected with lags, in weekly chunks to limit the number of lags, and sorted as a short array.
    NaN is the sentinel for missing values because it sorts last.
    """
    day_lags = (series.back(series.value, offset) for offset in range(DAYS_PER_WEEK))
    weekly = panel.withColumn(
        "_week", array(*(coalesce(v, lit(math.nan)) for v in day_lags))
    )
    sorted_arrays, medians = {}, {}
    for name, size in window_sizes.items():
        week_lags = (
            series.back("_week", offset) for offset in range(0, size, DAYS_PER_WEEK)
        )
        sorted_arrays[name] = sort_array(F.slice(concat(*week_lags), 1, size))
        values = col(name)
        median = (values[(size - 1) // 2] + values[size // 2]) / 2
        medians[name] = when(~isnan(values[size - 1]), median)
    return weekly.withColumns(sorted_arrays).withColumns(medians).drop("_week")


@dataclass(frozen=True)
class TimeFeatures:
    """Lag and rolling mean features for a time series.

    With ``include_current``, each mean includes the current row's value. This leaks the target
    and inflates validation scores, so disable it when measuring accuracy.
    """

    lags: Sequence[int]
    windows: Sequence[int]
    include_current: bool = True
    series: SeriesSpec = SALES_SPEC

    @classmethod
    def of(cls, settings: Settings, include_current: bool = True) -> TimeFeatures:
        """Create the sales features configured in ``settings``."""
        return cls(settings.lags, settings.windows, include_current)

    @property
    def lag_names(self) -> dict[str, int]:
        """Column name and offset of each lag."""
        return {f"lagged_{self.series.value}_{lag}": lag for lag in self.lags}

    @property
    def mean_names(self) -> dict[str, int]:
        """Column name and window size of each rolling mean."""
        return {f"rolling_mean_{size}_days": size for size in self.windows}

    @property
    def names(self) -> list[str]:
        """All feature column names: lags first, then rolling means."""
        return [*self.lag_names, *self.mean_names]

    @property
    def reach(self) -> int:
        """Lookback length: the number of preceding rows needed to compute a row's features."""
        return max(
            [*self.lags, *(size - self.include_current for size in self.windows)]
        )

    def add(self, panel: DataFrame) -> DataFrame:
        """Add the features to a panel using row-based windows, ignoring calendar gaps.

        A mean is null if its window is incomplete or contains a null.
        """
        return panel.withColumns(self.columns())

    def columns(self) -> dict[str, Column]:
        """Return the feature expressions used by ``add``, keyed by column name."""
        series = self.series
        lags = {
            name: series.back(series.value, lag) for name, lag in self.lag_names.items()
        }
        means = {
            name: rolling(F.sum, size, self.include_current, series) / size
            for name, size in self.mean_names.items()
        }
        return lags | means

    def add_by_calendar(self, panel: DataFrame) -> DataFrame:
        """Add the features using range-based windows over calendar days.

        A lag is null if that exact date is missing. A mean covers the values observed in its
        window, and ``observed_<size>_days`` holds their count.
        """
        value_col = self.series.value
        window = Window.partitionBy(*self.series.keys).orderBy("_day_no")
        end = 0 if self.include_current else -1
        frames = {
            size: window.rangeBetween(end - size + 1, end) for size in self.windows
        }
        features = {
            name: F.max(value_col).over(window.rangeBetween(-lag, -lag))
            for name, lag in self.lag_names.items()
        }
        for name, size in self.mean_names.items():
            features[name] = avg(value_col).over(frames[size])
        for size in self.windows:
            features[f"observed_{size}_days"] = (
                count(value_col).over(frames[size]).cast("int")
            )
        with_epoch_day = panel.withColumn("_day_no", unix_date(self.series.time))
        return with_epoch_day.withColumns(features).drop("_day_no")

    def following(self, history: Column) -> dict[str, Column]:
        """Compute the next row's features from an array of past values in date order."""
        if self.include_current:
            raise ValueError("features that include the current value need that value")
        lags = {
            name: try_element_at(history, lit(-lag))
            for name, lag in self.lag_names.items()
        }
        means = {
            name: when(F.size(history) >= size, array_mean(last_items(history, size)))
            for name, size in self.mean_names.items()
        }
        return lags | means
