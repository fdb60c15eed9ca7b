"""Tests for column expressions and settings."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from panelcast import DEFAULTS, Settings
from panelcast.functions.dates import calendar_parts
from panelcast.functions.statistics import pearson_corr
from panelcast.functions.values import array_mean, cap, last_items
from panelcast.sources.tables import create_small_dataframe
from tests.comparison import values


def test_dates_are_derived_from_history_and_horizon():
    assert DEFAULTS.warmup_end == date(2013, 1, 28)
    assert DEFAULTS.holdout_cutoff == date(2017, 7, 30)
    assert (DEFAULTS.horizon_start, DEFAULTS.horizon_end) == (
        date(2017, 8, 16),
        date(2017, 8, 31),
    )


@pytest.mark.parametrize(
    "wrong",
    [{"lags": (0,)}, {"windows": ()}, {"folds": 0}, {"first_day": date(2020, 1, 1)}],
)
def test_invalid_settings_raise(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_cap_has_no_lower_bound_and_fills_missing_values_by_default(spark):
    sales = [-5.0, 9999.0, 10000.0, 10001.0, None, math.nan]
    df = create_small_dataframe(
        spark, enumerate(sales), "id int, sales double"
    ).withColumns(
        {"filled": cap("sales", 10000), "kept": cap("sales", 10000, keep_missing=True)}
    )
    assert values(df, "filled", "id") == [-5, 9999, 10000, 10000, 10000, 10000]
    assert values(df, "kept", "id") == [-5, 9999, 10000, 10000, None, None]


def test_day_of_week_is_zero_based_from_monday(spark):
    df = create_small_dataframe(
        spark, [(date(2017, 8, day),) for day in (14, 18, 19, 20)], "date date"
    )
    calendar_df = df.withColumns(calendar_parts("date"))
    assert values(calendar_df, "day_of_week") == [0, 4, 5, 6]
    assert values(calendar_df, "is_weekend") == [0, 0, 1, 1]


def test_correlation_with_constant_is_null_across_partitions(spark):
    df = spark.range(0, 1003, numPartitions=7).withColumn("flat", col("id") * 0 + 0.1)
    id_col = col("id")
    sparse_col = when(col("id") == 5, 1.0)
    actual = df.agg(
        pearson_corr(id_col, col("flat")),
        pearson_corr(id_col, sparse_col),
        pearson_corr(id_col, -3 * id_col),
    ).first()
    assert tuple(actual) == (None, None, pytest.approx(-1))


def test_mean_of_last_items_requires_non_null_values(spark):
    arrays = [[], [4.0], [None, 1.0, 3.0], [1.0, None]]
    df = create_small_dataframe(spark, enumerate(arrays), "id int, past array<double>")
    means_df = df.withColumn("mean", array_mean(last_items(col("past"), 2)))
    assert values(means_df, "mean", "id") == [None, 4, 2, None]
