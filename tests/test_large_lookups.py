"""Tests that joins to lookups too large to broadcast stream fact rows without buffering them."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from panelcast.operators import sizing
from panelcast.operators.columns import move_to_front
from panelcast.operators.joins import JOIN_TYPES, join_lookup
from panelcast.plans import features, features_sql, profiling, profiling_sql
from panelcast.sources.files import materialize
from tests.comparison import assert_same_rows, run_sql
from tests.test_plan_shapes import explain_plan

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def facts(spark):
    join_key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(0, 300, numPartitions=5).withColumn("key", join_key)


def make_stored_lookup(spark, num_rows: int):
    """Return a materialized lookup table in which every key, including null, appears twice."""
    return materialize(
        spark.range(0, num_rows, 1, 1).selectExpr("nullif(id div 2, 1) key", "id entry")
    )


def assert_lookups_are_build_side(df, joins: int = 1) -> None:
    plan_tree = explain_plan(df).split("\n\n")[0]
    join_lines = [line for line in plan_tree.splitlines() if "Join" in line]
    assert len(join_lines) == joins
    assert all(
        "ShuffledHashJoin" in line and "BuildRight" in line for line in join_lines
    )


def test_null_counts_uses_shuffled_hash_join_for_stores(spark, messy_dir):
    counts_df = profiling.null_counts(spark, messy_dir)
    assert "ShuffledHashJoin Inner BuildRight" in explain_plan(counts_df)
    assert_same_rows(counts_df, run_sql(profiling_sql.NULL_COUNTS, messy_dir))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_with_null_and_duplicate_keys_is_build_side(spark, facts, how):
    lookup_df = make_stored_lookup(spark, 100)
    joined_df = join_lookup(facts, lookup_df, ["key"], how)
    assert_lookups_are_build_side(joined_df)
    assert_same_rows(
        joined_df, move_to_front(facts.join(lookup_df, "key", how), ["id"])
    )


def test_partition_count_scales_with_lookup_size(spark, facts, monkeypatch):
    monkeypatch.setattr(sizing, "HELD_BYTES_PER_TASK", 64 << 10)
    partition_counts = []
    for num_rows in (4_000, 16_000):
        lookup_df = make_stored_lookup(spark, num_rows).where("entry > 0").select("key")
        joined_df = join_lookup(facts, lookup_df, ["key"], "left")
        assert_lookups_are_build_side(joined_df)
        assert_same_rows(
            joined_df, facts.join(lookup_df, "key", "left").select("id", "key")
        )
        partition_counts.append(joined_df.rdd.getNumPartitions())
    assert (
        partition_counts[1]
        > 3 * partition_counts[0]
        > 3 * sizing.estimate_shuffle_partitions(facts)
    )


def test_lookup_of_unknown_size_uses_spillable_sort_merge_join(spark, facts):
    lookup_df = spark.sparkContext.parallelize([(0,)]).toDF("key bigint")
    assert "SortMergeJoin" in explain_plan(join_lookup(facts, lookup_df, ["key"]))


def test_store_and_calendar_lookups_are_build_side_in_feature_table(spark, messy_dir):
    features_df = features.capped_feature_table(spark, messy_dir)
    assert_lookups_are_build_side(features_df, joins=2)
    assert_same_rows(features_df, run_sql(features_sql.CAPPED_FEATURE_TABLE, messy_dir))


def test_overestimated_lookup_size_does_not_add_partitions(spark, facts, many_tasks):
    lookup_df = make_stored_lookup(spark, 100).join(
        make_stored_lookup(spark, 100).select("entry"), "entry"
    )
    assert join_lookup(
        facts, lookup_df, ["key"]
    ).rdd.getNumPartitions() == sizing.estimate_shuffle_partitions(facts)
