"""Tests that a large history is deduplicated in bounded partitions and not reshuffled afterwards."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, greatest, lit

from panelcast.operators import sizing
from panelcast.operators.panel import PANEL_KEY, SERIES_KEY, latest_rows, to_panel
from panelcast.operators.windows import TimeFeatures
from panelcast.plans import features, features_sql, profiling, profiling_sql
from panelcast.sources import files
from tests.comparison import assert_same_rows, run_sql
from tests.test_plan_shapes import (
    explain_plan,
    get_shuffle_keys,
    count_shuffled_records,
)

REPARTITION_MARKER = "REPARTITION_BY_NUM"


@pytest.fixture
def as_if_large(monkeypatch):
    overrides = {
        "LARGE_BYTES": 0,
        "SAMPLE_SHARE": 1.0,
        "ROWS_PER_TASK": 1,
        "UNBUFFERED_TASKS": 8,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(sizing, name, value)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.time_features, features_sql.TIME_FEATURES),
        (features.capped_feature_table, features_sql.CAPPED_FEATURE_TABLE),
    ],
    ids=["time_features", "capped_feature_table"],
)
def test_large_history_skips_map_side_aggregation(
    spark, messy_dir, as_if_large, job, statement
):
    result_df = job(spark, messy_dir)
    assert REPARTITION_MARKER in explain_plan(result_df)
    assert get_shuffle_keys(result_df)[:2] == [list(PANEL_KEY), list(SERIES_KEY)]
    assert_same_rows(result_df, run_sql(statement, messy_dir))


def test_skewed_panel_key_is_deduplicated_before_shuffle(spark, as_if_large):
    store_col = greatest(col("id"), lit(500))
    key_columns = {
        "store_nbr": store_col,
        "family": lit("A"),
        "date": lit("2017-01-01").cast("date"),
    }
    panel_df = to_panel(spark.range(1000).withColumns(key_columns))
    assert REPARTITION_MARKER not in explain_plan(panel_df) and panel_df.count() == 500


@pytest.mark.parametrize(
    "job",
    [features.features_and_label, features.capped_feature_table, profiling.null_counts],
)
def test_windows_reuse_deduplication_partitioning(spark, messy_dir, as_if_large, job):
    series_shuffle_pattern = (
        r"hashpartitioning\(store_nbr#\w+, family#\w+, \d+\), (\w+)"
    )
    assert re.findall(series_shuffle_pattern, explain_plan(job(spark, messy_dir))) == [
        REPARTITION_MARKER
    ]


def test_only_skewed_series_is_shuffled_twice(spark, as_if_large):
    sales_df = spark.range(0, 1000, 1, 2).selectExpr(
        "id",
        "greatest(id div 10, 29) AS store_nbr",
        "'A' AS family",
        "date_add(date '2017-01-01', int(id % 10)) AS date",
        "double(id) AS sales",
    )
    features_df = TimeFeatures([1], [2]).add(to_panel(sales_df))
    assert count_shuffled_records(features_df) == 700 + 2 * 10
    lags = {row.id: row.lagged_sales_1 for row in features_df.collect()}
    assert lags == {
        row_id: row_id - 1 if row_id % 10 else None for row_id in range(290, 1000)
    }


def test_partition_sizing_and_skew_detection_share_one_scan(spark, as_if_large):
    rows_scanned = spark.sparkContext.accumulator(0)

    def make_record(row_id: int) -> tuple:
        rows_scanned.add(1)
        return row_id, max(row_id // 10, 29), "A", date(2017, 1, 1 + row_id % 10)

    records_rdd = spark.sparkContext.range(1000, numSlices=2).map(make_record)
    panel_df = to_panel(
        records_rdd.toDF("id bigint, store_nbr bigint, family string, date date")
    )
    assert "Union" in explain_plan(panel_df) and rows_scanned.value == 1000


def get_operators_after_repartition(df) -> list[str]:
    """Return the names of the operators between the explicit repartition and the next shuffle."""
    paths = [[df._jdf.queryExecution().executedPlan().executedPlan()]]
    while REPARTITION_MARKER not in (path := paths.pop())[-1].simpleString(100):
        children = path[-1].children()
        paths += [[*path, children.apply(index)] for index in range(children.size())]
    names = [node.nodeName() for node in reversed(path[:-1])]
    return names[: [*names, "Exchange"].index("Exchange")]


def assert_single_sort_before_window(df) -> None:
    operators = get_operators_after_repartition(df)
    assert operators[:2] == ["Sort", "Window"] and operators.count("Sort") == 1


def test_min_max_scaling_uses_single_sort(spark, messy_dir, as_if_large):
    with patch.object(
        files, "materialize", wraps=files.materialize
    ) as mock_materialize:
        scaled_df = features.min_max_scaled_features(spark, messy_dir)
    assert_single_sort_before_window(mock_materialize.call_args.args[0])
    assert_same_rows(
        scaled_df, run_sql(features_sql.MIN_MAX_SCALED_FEATURES, messy_dir)
    )


def test_sort_based_and_aggregate_based_deduplication_match(spark, as_if_large):
    sales_df = spark.range(0, 1000, 1, 2).selectExpr(
        "id",
        "id div 20 AS store_nbr",
        "'A' AS family",
        "date_add(date '2017-01-01', int(nullif(id % 7, 0))) AS date",
        "double(nullif(id % 3, 0)) AS sales",
    )
    panel_df = to_panel(sales_df.union(sales_df))
    assert_single_sort_before_window(panel_df)
    assert_same_rows(panel_df, latest_rows(sales_df, PANEL_KEY, ["id"]))


def test_null_counts_uses_single_sort(spark, messy_dir, as_if_large):
    counts_df = profiling.null_counts(spark, messy_dir)
    assert_single_sort_before_window(counts_df)
    assert_same_rows(counts_df, run_sql(profiling_sql.NULL_COUNTS, messy_dir))


def test_capped_feature_table_uses_single_sort(spark, messy_dir, as_if_large):
    assert_single_sort_before_window(features.capped_feature_table(spark, messy_dir))
