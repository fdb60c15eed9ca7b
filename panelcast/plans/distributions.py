"""Sales distribution jobs, mainly used to choose the sales cap and measure its impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, when, year

from panelcast.functions.dates import month_start
from panelcast.functions.statistics import estimate_distinct, sum_or_zero
from panelcast.functions.values import cap
from panelcast.operators import quantiles
from panelcast.operators.columns import explode_records
from panelcast.operators.panel import SERIES_KEY, has_series_key, to_panel
from panelcast.operators.profiling import histogram
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources.files import materialize
from panelcast.sources.tables import Inputs, create_small_dataframe

VARIANTS = ("raw", "capped")


def series_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each series' mean sales over all its records, before and after capping."""
    history = Inputs(spark, data_dir).history.where(has_series_key())
    return history.groupBy(*SERIES_KEY).agg(
        count("*").alias("row_count"),
        avg("sales").alias("raw_mean"),
        avg(cap("sales", settings.cap)).alias("capped_mean"),
    )


def series_mean_box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact box plot statistics of the series means, before and after capping."""
    return compute_mean_box_stats(series_means(spark, data_dir, settings))


def compute_mean_box_stats(series_stats: DataFrame) -> DataFrame:
    """Return one row of box plot statistics each for ``raw_mean`` and ``capped_mean``."""
    unpivoted = explode_records(
        {"variant": name, "mean": col(f"{name}_mean")} for name in VARIANTS
    )
    means = materialize(series_stats.select(unpivoted))
    quartiles = quantiles.exact_quantiles(means, "mean", ["variant"])
    box_stats = quantiles.compute_boxplot_stats(means, "mean", quartiles, ["variant"])
    variants = create_small_dataframe(
        series_stats.sparkSession, zip(VARIANTS), "variant string"
    )
    return (
        variants.join(box_stats, "variant", "left")
        .withColumnRenamed("row_count", "series_count")
        .fillna(0, ["series_count", "outliers"])
    )


def outlier_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series whose mean is an IQR outlier among all series or within its family."""
    group_keys = ["scope", "peers"]
    scopes = explode_records(
        [{"scope": "all", "peers": ""}, {"scope": "family", "peers": col("family")}]
    )
    means = materialize(
        series_means(spark, data_dir).select(*SERIES_KEY, "raw_mean", scopes)
    )
    quartiles = quantiles.exact_quantiles(
        means, "raw_mean", group_keys, {"q1": 0.25, "q3": 0.75}
    )
    return (
        quantiles.join_group_stats(means, quartiles, group_keys)
        .withColumn("side", quantiles.outlier_side("raw_mean"))
        .where(col("side").isNotNull())
        .select("scope", *SERIES_KEY, "raw_mean", "q1", "q3", "side")
    )


def sales_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of capped sales across all records."""
    capped = Inputs(spark, data_dir).history.select(
        cap("sales", settings.cap).alias("sales")
    )
    return histogram(capped, "sales", bins)


def cap_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the sales removed and the missing values filled by capping, per family and year."""
    excess = when(col("sales") > settings.cap, col("sales") - settings.cap)
    panel = to_panel(Inputs(spark, data_dir).history)
    return panel.groupBy("family", year("date").alias("year")).agg(
        count("*").alias("row_count"),
        count(excess).alias("rows_above"),
        count_if(isnull("sales")).alias("rows_missing"),
        sum_or_zero("sales").alias("total_sales"),
        sum_or_zero(excess).alias("sales_cut"),
    )


def approx_sales_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate sales quartiles and upper percentiles per family, within 0.1% rank error."""
    fractions = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    history = Inputs(spark, data_dir).history
    estimates = quantiles.approx_quantiles(
        history, "sales", ["family"], fractions, 5_000
    )
    unpivoted = explode_records(
        {"percent": p, "quantile": col(f"p{p}")} for p in percentiles
    )
    return estimates.select("*", unpivoted).select(
        "family", "percent", "row_count", "quantile"
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales box plot statistics per store, using quartiles within 0.5% rank error."""
    history = Inputs(spark, data_dir).history
    quartiles = quantiles.approx_quantiles(
        history, "sales", ["store_nbr"], accuracy=1_000
    )
    return quantiles.compute_boxplot_stats(history, "sales", quartiles, ["store_nbr"])


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stores and series with positive sales in each month."""
    positive_sales = Inputs(spark, data_dir).history.where(
        has_series_key() & (col("sales") > 0)
    )
    return positive_sales.groupBy(month_start("date").alias("month_start")).agg(
        count("*").alias("row_count"),
        estimate_distinct("store_nbr").alias("active_stores"),
        estimate_distinct(*SERIES_KEY).alias("active_series"),
    )
