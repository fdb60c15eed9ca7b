"""Jobs that analyze sales drivers: weekdays, holidays, oil prices, location and autocorrelation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    grouping,
    inline,
    lit,
    regr_count,
    stddev,
    struct,
    try_divide,
    when,
)

from panelcast.functions.dates import day_of_week, month_start, weekend_flag
from panelcast.functions.statistics import pearson_corr, sum_or_zero
from panelcast.functions.values import cap
from panelcast.operators.holidays import add_holiday_flag
from panelcast.operators.oil import add_oil_price
from panelcast.operators.panel import PANEL_KEY, SALES_SPEC, SERIES_KEY, to_panel
from panelcast.operators.stores import add_store_attributes, filter_known_stores
from panelcast.operators.windows import rolling
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources.tables import Inputs


def sales_by_weekday(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum capped sales by day of week for known stores, without deduplicating rows."""
    inputs = Inputs(spark, data_dir)
    return (
        filter_known_stores(inputs.history, inputs.stores)
        .groupBy(
            day_of_week("date").alias("day_of_week"),
            weekend_flag("date").alias("is_weekend"),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(cap("sales", settings.cap)).alias("total_sales"),
        )
    )


def holiday_weekend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's mean holiday and weekend sales as a ratio to its weekday mean."""
    inputs = Inputs(spark, data_dir)
    observed = to_panel(inputs.history).where(col("sales").isNotNull())
    with_holidays = add_holiday_flag(
        add_store_attributes(observed, inputs.stores), inputs.holidays
    )
    day_kind = (
        when(col("is_holiday"), "holiday")
        .when(weekend_flag("date") == 1, "weekend")
        .otherwise("weekday")
    )
    means = with_holidays.groupBy("family", day_kind.alias("day_kind")).agg(
        count("*").alias("row_count"), avg("sales").alias("mean_sales")
    )
    weekday_mean = F.max(when(col("day_kind") == "weekday", col("mean_sales")))
    baseline = weekday_mean.over(Window.partitionBy("family"))
    return means.withColumn("uplift", try_divide("mean_sales", baseline))


def oil_sales_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate each family's daily mean sales with the oil price and with its daily change."""
    inputs = Inputs(spark, data_dir)
    daily_means = (
        to_panel(inputs.history)
        .groupBy("family", "date")
        .agg(avg("sales").alias("sales"))
    )
    date_range = (settings.first_day, settings.horizon_end)
    with_oil = add_oil_price(
        daily_means, inputs.oil_quotes, *date_range, with_change=True
    ).dropna()
    return with_oil.groupBy("family").agg(
        count("*").alias("days"),
        pearson_corr(col("sales"), col("oil_price")).alias("price_correlation"),
        pearson_corr(col("sales"), col("oil_change")).alias("change_correlation"),
    )


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales to the store, city, state and chain levels.

    Sales are pre-aggregated per store before joining the stores table and applying grouping sets.
    """
    inputs = Inputs(spark, data_dir)
    store_totals = (
        to_panel(inputs.history)
        .groupBy(month_start("date").alias("month_start"), "store_nbr")
        .agg(count("*").alias("rows"), F.sum("sales").alias("sales"))
    )
    rollup_columns = ["month_start", "state", "city", "store_nbr"]
    level = (
        when(grouping("state") == 1, "chain")
        .when(grouping("city") == 1, "state")
        .when(grouping("store_nbr") == 1, "city")
        .otherwise("store")
    )
    return (
        add_store_attributes(store_totals, inputs.stores)
        .groupingSets(
            [rollup_columns[:depth] for depth in range(1, len(rollup_columns) + 1)],
            *rollup_columns,
        )
        .agg(
            level.alias("level"),
            F.sum("rows").alias("row_count"),
            sum_or_zero("sales").alias("total_sales"),
        )
        .select("month_start", "level", *rollup_columns[1:], "row_count", "total_sales")
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = (1, 2, 7, 14, 28)
) -> DataFrame:
    """Compute each series' autocorrelation at ``lags``, to help choose lags and window sizes."""
    sales = col("sales")
    with_lags = to_panel(Inputs(spark, data_dir).history).withColumns(
        {f"lag_{lag}": SALES_SPEC.back("sales", lag) for lag in lags}
    )
    lag_stats = [
        struct(
            lit(lag).alias("lag_rows"),
            regr_count(sales, f"lag_{lag}").alias("pairs"),
            pearson_corr(sales, col(f"lag_{lag}")).alias("correlation"),
        )
        for lag in lags
    ]
    series_stats = with_lags.groupBy(*SERIES_KEY).agg(
        array(*lag_stats).alias("measures")
    )
    return series_stats.select(*SERIES_KEY, inline("measures"))


def sales_spikes(
    spark: SparkSession, data_dir: str, window: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Find days whose absolute z-score against the prior ``window`` rows exceeds ``threshold``."""
    prior_stats = {
        "prior_mean": rolling(avg, window, include_current=False),
        "prior_stddev": rolling(stddev, window, include_current=False),
    }
    z_score = try_divide(col("sales") - col("prior_mean"), "prior_stddev")
    return (
        to_panel(Inputs(spark, data_dir).history)
        .select(*PANEL_KEY, "sales")
        .withColumns(prior_stats)
        .withColumn("score", z_score)
        .where(F.abs("score") > threshold)
    )
