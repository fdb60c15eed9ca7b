"""Tests for panel construction, window features, gap filling, snapshots and user-defined functions."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import stddev

from panelcast.operators import gaps
from panelcast.operators.apply import apply_per_series, map_values
from panelcast.operators.oil import build_daily_oil_prices
from panelcast.operators.panel import SeriesSpec, to_panel
from panelcast.operators.windows import TimeFeatures, add_rolling_medians, rolling
from panelcast.sources.tables import create_small_dataframe
from tests.comparison import values

START_DATE = date(2016, 12, 23)
REPORT_SCHEMA = "id bigint, store_nbr bigint, family string, date date, sales double"


def make_series(spark, sales, offsets=None):
    offset_sales = zip(offsets or range(len(sales)), sales, strict=True)
    rows = [
        (i, 1, "BREAD", START_DATE + timedelta(day), value)
        for i, (day, value) in enumerate(offset_sales)
    ]
    return create_small_dataframe(spark, reversed(rows), REPORT_SCHEMA)


def test_to_panel_deduplicates_by_highest_id_even_if_value_is_null(spark):
    panel = to_panel(make_series(spark, [5.0, None, 1.0, 2.0], offsets=[0, 0, 1, 1]))
    assert values(panel, "sales") == [None, 2]


def test_time_features_are_row_based_unless_added_by_calendar(spark):
    panel = make_series(spark, [1.0, 2.0, 6.0, 10.0], offsets=[0, 1, 3, 4])
    features = TimeFeatures(lags=[1], windows=[3])
    by_row = features.add(panel)
    by_day = features.add_by_calendar(panel)
    assert values(by_row, "lagged_sales_1") == [None, 1, 2, 6]
    assert values(by_row, "rolling_mean_3_days") == [None, None, 3, 6]
    assert values(by_day, "lagged_sales_1") == [None, 1, None, 6]
    assert values(by_day, "rolling_mean_3_days") == [1, 1.5, 4, 8]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    sales=st.lists(st.integers(-50, 50).map(float), min_size=20, max_size=40),
    null_index=st.integers(0, 19),
    size=st.integers(2, 16),
)
def test_rolling_statistics_match_pandas_for_any_window_size(
    spark, sales, null_index, size
):
    sales[null_index] = None
    df = add_rolling_medians(make_series(spark, sales), {"median": size})
    df = df.withColumn("std", rolling(stddev, size))
    for name, include_current in (("mean", True), ("earlier", False)):
        df = TimeFeatures([], [size], include_current).add(df)
        df = df.withColumnRenamed(f"rolling_mean_{size}_days", name)
    expected = (
        pd.Series(sales, dtype=float).rolling(size).agg(["mean", "median", "std"])
    )
    expected["earlier"] = expected["mean"].shift()
    actual = df.orderBy("date").select(*expected.columns).toArrow().to_pandas()
    pd.testing.assert_frame_equal(actual, expected, atol=1e-6)


def test_time_features_support_custom_column_names(spark):
    df = create_small_dataframe(
        spark, [("a", 1, 2.0), ("a", 2, 4.0)], "item string, week int, units double"
    )
    features = TimeFeatures([1], [2], series=SeriesSpec(("item",), "week", "units"))
    assert values(features.add(df), "lagged_units_1", "week") == [None, 2]


def test_daily_oil_prices_compute_each_gap_fill_stage(spark):
    prices_by_offset = {-1: 99.0, 1: 10.0, 2: None, 4: 20.0, 6: 99.0}
    quotes = [
        (START_DATE + timedelta(day), price) for day, price in prices_by_offset.items()
    ]
    quotes_df = create_small_dataframe(
        spark, quotes, "any_name date, other_name double"
    )
    filled_df = build_daily_oil_prices(quotes_df, START_DATE, START_DATE + timedelta(5))
    assert values(filled_df, "forward_fill") == [None, 10, 10, 10, 20, 20]
    assert values(filled_df, "backward_fill") == [10, 10, 20, 20, 20, None]
    assert values(filled_df, "midpoint_fill") == [None, 10, 15, 15, 20, None]
    assert values(filled_df, "oil_price") == [10, 10, 15, 15, 20, 20]
    assert values(filled_df, "oil_change") == [None, 0, 5, 0, 5, 0]


def test_date_spine_is_inclusive_and_rejects_reversed_range(spark):
    assert values(gaps.date_spine(spark, START_DATE, START_DATE), "date") == [
        START_DATE
    ]
    with pytest.raises(ValueError):
        gaps.date_spine(spark, START_DATE, START_DATE - timedelta(1))


def test_map_values_passes_nulls_as_nan_and_forwards_kwargs(spark):
    def format_value(value, unit):
        return "none" if math.isnan(value) else f"{value:g} {unit}"

    text_col = map_values("sales", format_value, "string", unit="kg")
    assert values(make_series(spark, [2.0, None]).withColumn("t", text_col), "t") == [
        "2 kg",
        "none",
    ]


def test_apply_per_series_passes_complete_sorted_series_across_arrow_batches(spark):
    def summarise(series_pdf, shortest):
        summary = series_pdf.head(1)[["store_nbr"]].assign(
            seen=[series_pdf["sales"].tolist()]
        )
        return summary if len(series_pdf) >= shortest else summary.head(0)

    lengths = {store: store * 2 - 1 for store in range(1, 7)}
    rows = [
        (0, store, "BREAD", START_DATE + timedelta(day), float(day))
        for store, length in lengths.items()
        for day in reversed(range(length))
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        panel = create_small_dataframe(spark, rows, REPORT_SCHEMA)
        schema = "store_nbr bigint, seen array<double>"
        actual = sorted(
            map(tuple, apply_per_series(panel, summarise, schema, shortest=2).collect())
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == [
        (store, list(range(size))) for store, size in lengths.items() if size >= 2
    ]
