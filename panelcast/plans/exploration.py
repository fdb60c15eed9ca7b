"""Exploratory data analysis job that profiles a dataset into a single table of statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from panelcast.functions.dates import day_of_week
from panelcast.functions.values import cap
from panelcast.operators.columns import explode_records, union_by_name
from panelcast.operators.holidays import add_holiday_flag
from panelcast.operators.panel import SERIES_KEY, has_series_key, get_panel_keys
from panelcast.operators.profiling import histogram
from panelcast.operators.stores import add_store_attributes, filter_known_stores
from panelcast.operators.windows import TimeFeatures
from panelcast.plans.distributions import compute_mean_box_stats
from panelcast.plans.enrichment import oil_daily_filled
from panelcast.session import run_concurrently
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.tables import Inputs

BOX_STAT_COLUMNS = ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


@files.frees_scratch
def exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report row counts, missing prices, distributions, holiday/weekday totals and feature nulls.

    Writes the ``exploration_report`` table with one row per ``section`` and ``item``. The history
    is scanned three times: for the summary, the histogram and the series lengths.
    """
    inputs = Inputs(spark, data_dir)
    history = inputs.history.select(
        *SERIES_KEY, "date", "sales", cap("sales", settings.cap).alias("capped")
    )
    summary = files.materialize(_aggregate_history(history, inputs))
    known_store_summary = filter_known_stores(summary, inputs.stores)
    holiday_counts = {
        "true": _count_reports_where(col("is_holiday")),
        "false": _count_reports_where(~col("is_holiday")),
    }
    box_items = (
        {"item": name, "value": col(name).cast("double")} for name in BOX_STAT_COLUMNS
    )
    box_stats, sales_bounds, feature_nulls = run_concurrently(
        spark,
        [
            lambda: compute_mean_box_stats(_compute_series_means(summary)).select(
                "variant", explode_records(box_items)
            ),
            summary.agg(F.min("lowest"), F.max("highest")).first,
            lambda: files.materialize(
                _count_feature_nulls(inputs, TimeFeatures.of(settings))
            ),
        ],
    )
    filled_oil = oil_daily_filled(spark, data_dir, settings)
    sections = [
        _build_totals_section(
            "rows", summary, {"sales_history": _count_reports_where(lit(True))}
        ),
        _build_totals_section("rows", inputs.oil_quotes, {"oil_quotes": count("*")}),
        _build_totals_section(
            "oil_missing", inputs.oil_quotes, {"raw": _count_nulls("barrel_price")}
        ),
        _build_totals_section(
            "oil_missing", filled_oil, {"filled": _count_nulls("oil_price")}
        ),
        _build_section(concat(lit("box_"), "variant"), box_stats, "item", "value"),
        _build_section(
            "histogram",
            histogram(history, "capped", extremes=sales_bounds),
            "bin",
            "row_count",
        ),
        _build_totals_section("is_holiday", known_store_summary, holiday_counts),
        _build_section(
            "weekday",
            known_store_summary.groupBy("weekday").sum("capped"),
            "weekday",
            "sum(capped)",
        ),
        feature_nulls,
    ]
    path = f"{files.resolve_output_folder(spark, out_dir)}/exploration_report"
    return files.write_table(union_by_name(sections), path)


def _aggregate_history(history: DataFrame, inputs: Inputs) -> DataFrame:
    """Compute counts, sums and min/max per store, family, weekday and holiday flag."""
    with_stores = add_store_attributes(history, inputs.stores, keep_unknown=True)
    return (
        add_holiday_flag(with_stores, inputs.holidays)
        .groupBy(*SERIES_KEY, day_of_week("date").alias("weekday"), "is_holiday")
        .agg(
            count("*").alias("reports"),
            count("sales").alias("observed"),
            F.sum("sales").alias("sales"),
            F.sum("capped").alias("capped"),
            F.min("capped").alias("lowest"),
            F.max("capped").alias("highest"),
        )
    )


def _compute_series_means(summary: DataFrame) -> DataFrame:
    by_series = summary.where(has_series_key()).groupBy(*SERIES_KEY)
    return by_series.agg(
        try_divide(F.sum("sales"), F.sum("observed")).alias("raw_mean"),
        (F.sum("capped") / F.sum("reports")).alias("capped_mean"),
    )


def _count_feature_nulls(inputs: Inputs, features: TimeFeatures) -> DataFrame:
    """Derive each time feature's null count from the series lengths.

    Capped sales are never null, so a feature is null only in the warm-up rows of a series.
    """
    series_lengths = filter_known_stores(
        get_panel_keys(inputs.history).groupBy(*SERIES_KEY).count(), inputs.stores
    )
    warmup_rows = features.lag_names | {
        name: size - 1 for name, size in features.mean_names.items()
    }
    null_counts = {
        name: _sum_or_zero(least("count", lit(num_rows)))
        for name, num_rows in warmup_rows.items()
    }
    return _build_totals_section("feature_nulls", series_lengths, null_counts)


def _count_reports_where(condition: Column) -> Column:
    return _sum_or_zero(when(condition, col("reports")))


def _sum_or_zero(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))


def _count_nulls(col_name: str) -> Column:
    return count_if(isnull(col_name))


def _build_section(
    section: Column | str, df: DataFrame, item_col: str, value_col: str
) -> DataFrame:
    """Build a report section with one item per input row."""
    return df.select(
        lit(section).alias("section"),
        col(item_col).cast("string").alias("item"),
        col(value_col).cast("double").alias("value"),
    )


def _build_totals_section(
    section: str, df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Build a report section with one item per global aggregate."""
    totals = df.agg(*(aggregate.alias(item) for item, aggregate in aggregates.items()))
    return _build_section(
        section, totals.unpivot([], None, "item", "value"), "item", "value"
    )
