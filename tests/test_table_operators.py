"""Tests for column helpers, joins, row numbering, quantiles, profiling and scaling."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from panelcast import InputError
from panelcast.operators import columns, profiling, quantiles
from panelcast.operators.joins import JOIN_TYPES, join_large, join_lookup
from panelcast.operators.numbering import add_row_numbers
from panelcast.operators.scaling import ColumnMinMaxScaler
from panelcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows, values


def make_values_df(spark, samples):
    return create_small_dataframe(spark, zip(samples), "value double")


def test_unknown_column_or_column_count_mismatch_raises(spark):
    df = spark.range(1)
    with pytest.raises(InputError, match="lable"):
        columns.drop_columns(df, "lable")
    with pytest.raises(InputError, match="2 columns"):
        columns.rename_by_position(df, ["date", "price"])


def test_head_and_tail_return_rows_in_ascending_order(spark):
    df = spark.range(100).repartition(5)
    assert [row.id for row in columns.head(df, 2, ["id"]).collect()] == [0, 1]
    assert [row.id for row in columns.tail(df, 2, ["id"]).collect()] == [98, 99]


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE shuffle partition coalescing to mimic a large dataset."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("join", [join_lookup, join_large])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, join, how):
    join_key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    fact_df = spark.range(0, 300, numPartitions=5).withColumn("key", join_key)
    lookup_df = create_small_dataframe(
        spark, [(0, "hot"), (1, "rare"), (None, "none")], "key bigint, name string"
    )
    expected_df = columns.move_to_front(fact_df.join(lookup_df, "key", how), ["id"])
    assert_same_rows(join(fact_df, lookup_df, ["key"], how), expected_df)


@pytest.mark.parametrize("hot_key", [1, None])
@pytest.mark.parametrize("join", [join_lookup, join_large])
def test_hot_key_is_distributed_across_partitions(
    spark, without_broadcasts, without_coalescing, join, hot_key
):
    join_key = when(col("id") == 0, col("id")).otherwise(hot_key)
    fact_df = spark.range(0, 3200, numPartitions=32).withColumn("key", join_key)
    joined_df = join(fact_df, spark.range(2).toDF("key"), ["key"], "left")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 3200 / 3


def test_row_numbers_are_contiguous_across_range_partitions(spark, without_coalescing):
    df = spark.range(5000).withColumn("crowded", expr("if(id % 3 = 0, 7, id % 11)"))
    numbered_df = add_row_numbers(df, ["crowded", desc("id")])
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (row.crowded, -row.id))
    assert len(numbered_df.inputFiles()) > 1
    assert [row.row_no for row in sorted_rows] == list(range(5000))


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_quantiles_are_independent_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)] for size in range(1, 70)
    }
    groups[100] = [rng.gauss(0, 1) for _ in range(30_000)]
    groups[101] = [float(rng.choice([0, 0, 0, 1, 5])) for _ in range(5_000)]
    rows = [
        (name, value) for name, samples in groups.items() for value in [*samples, None]
    ]
    df = create_small_dataframe(spark, rows, "name int, value double").repartition(7)
    probabilities = {"lowest": 0.0, **quantiles.QUARTILES, "p99": 0.99, "highest": 1.0}
    quantile_rows = quantiles.exact_quantiles(
        df, "value", ["name"], probabilities, accuracy
    ).collect()
    assert len(quantile_rows) == len(groups)
    for name, *actual in quantile_rows:
        assert actual == pytest.approx(
            np.quantile(groups[name], list(probabilities.values())), 1e-12
        )


@pytest.mark.parametrize(
    ("items", "figures"),
    [
        ([1.0, 2.0, 3.0, 4.0, 100.0], (5, 2, 3, 4, 1, 4, 1)),
        ([1.0, 2.0, 3.0, 4.0, 7.0], (5, 2, 3, 4, 1, 7, 0)),
        ([0.0, 0.0, 0.0, 100.0], (4, 0, 0, 25, 0, 25, 1)),
        ([], (0, None, None, None, None, None, 0)),
    ],
)
def test_boxplot_stats_for_single_group(spark, items, figures):
    df = make_values_df(spark, items)
    stats_df = quantiles.compute_boxplot_stats(
        df, "value", quantiles.exact_quantiles(df, "value")
    )
    assert tuple(stats_df.first()) == figures


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-40, 40).map(lambda x: x * 10.0), min_size=1))
def test_histogram_matches_numpy(spark, samples):
    bins = profiling.histogram(
        make_values_df(spark, [*samples, None, math.nan]), "value"
    ).collect()
    counts, edges = np.histogram(samples)
    assert [row.row_count for row in bins] == list(counts)
    assert [row.lower_edge for row in bins] == pytest.approx(edges[:-1])


def test_profile_counts_nan_but_not_empty_string_as_missing(spark):
    df = create_small_dataframe(
        spark, [("", math.nan), (None, 1.0), ("a", None)], "`a.b` string, c double"
    )
    assert values(profiling.profile_columns(df), "missing", "column_no") == [1, 2]


def test_loaded_scaler_applies_fitted_bounds_to_new_data(spark, tmp_path):
    schema = "id int, size double, flat int, unknown double"
    train_df = create_small_dataframe(
        spark, [(0, 10.0, 3, None), (1, 20.0, 3, None)], schema
    )
    ColumnMinMaxScaler.fit(train_df, ["size", "flat", "unknown"]).save(
        spark, f"{tmp_path}/bounds.json"
    )
    new_df = create_small_dataframe(
        spark, [(0, 25.0, 3, 1.0), (1, None, None, None)], schema
    )
    scaled_df = ColumnMinMaxScaler.load(spark, f"{tmp_path}/bounds.json").apply(new_df)
    assert list(map(tuple, scaled_df.collect())) == [
        (0, 1.5, 0, None),
        (1, None, None, None),
    ]
