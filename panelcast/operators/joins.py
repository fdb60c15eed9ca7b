"""Joins that handle skewed keys.

Hot keys are salted: fact rows get a salt based on their source partition, and the matching row is
replicated once per salt. The fact columns come first in the output, in their original order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from panelcast.operators.columns import move_to_front
from panelcast.operators.sizing import (
    fits_broadcast,
    estimate_shuffle_partitions,
    estimate_in_memory_partitions,
)
from panelcast.sources.files import materialize

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
PIECES_PER_TASK = 4
KEY_HASH_BUCKETS = 1 << 22


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = 32,
) -> DataFrame:
    """Join batch or streaming facts to a much smaller lookup table, such as the store dimension.

    The lookup is broadcast if small enough, which avoids shuffling the facts. Otherwise every key
    is salted, saving a pass over the facts to detect hot keys. In the shuffle hash join, each task
    holds a bounded partition of the lookup and streams any number of facts against it. The build
    side cannot spill, so a lookup of unknown size uses a sort-merge join instead.
    """
    if fits_broadcast(lookup):
        return _join_keeping_column_order(facts, broadcast(lookup), on, how)
    join_keys = [*on, "_salt"]
    num_partitions = estimate_in_memory_partitions(lookup, salts)
    salted = _add_salt(facts, lit(salts))
    replicated = _replicate_per_salt(lookup, lit(salts))
    if num_partitions > estimate_shuffle_partitions(facts):
        salted = salted.repartition(num_partitions, *join_keys)
        replicated = replicated.repartition(num_partitions, *join_keys)
    return _join_keeping_column_order(
        salted,
        replicated.hint("shuffle_hash") if num_partitions else replicated,
        join_keys,
        how,
    ).drop("_salt")


def join_large(
    facts: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a table with one row per key that may be too large to replicate.

    Only hot keys are salted. Each salt bucket targets a fraction of the average partition size,
    since several buckets may hash to one partition. There are fewer hot keys than buckets, so the
    hot keys are broadcast. Detecting them takes a pass over the facts, which is skipped if either
    side is small. With no hot keys, a side already partitioned by the join key is not reshuffled.
    """
    if fits_broadcast(facts) or fits_broadcast(other):
        return _join_keeping_column_order(facts, other, on, how)
    key_hash = xxhash64(*on).alias("_key")
    rows_per_salt = max(
        facts.count() / (PIECES_PER_TASK * estimate_shuffle_partitions(facts)), 1
    )
    salt_counts = facts.groupBy(key_hash).agg(
        ceil(count("*") / rows_per_salt).cast("int").alias("_salts")
    )
    hot_keys = broadcast(materialize(salt_counts.where(col("_salts") > 1)))
    if hot_keys.isEmpty():
        return _join_keeping_column_order(facts, other, on, how)
    num_salts = coalesce("_salts", lit(1))
    salted, replicated = (
        salt_func(
            side.select("*", key_hash).join(hot_keys, "_key", "left"), num_salts
        ).drop("_key", "_salts")
        for side, salt_func in ((facts, _add_salt), (other, _replicate_per_salt))
    )
    return _join_keeping_column_order(salted, replicated, [*on, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(
    facts: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter facts to those matching ``keys`` without shuffling them, allowing false positives.

    Keys are hashed into ``KEY_HASH_BUCKETS`` buckets, which bounds the broadcast size regardless
    of key count. The false positive rate is the fraction of occupied buckets.
    """
    bucket = pmod(F.hash(*on), lit(KEY_HASH_BUCKETS)).alias("_slot")
    occupied_buckets = broadcast(keys.select(bucket).distinct())
    return (
        facts.select("*", bucket)
        .join(occupied_buckets, "_slot", "left_semi")
        .drop("_slot")
    )


def filter_by_keys_in_groups(
    facts: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    group_cols: Sequence[str],
    keep_matches: bool = True,
) -> DataFrame:
    """Semi-join facts to ``keys``, or anti-join them if ``keep_matches`` is false.

    The join uses only ``group_cols``, a subset of the key, so facts already partitioned by them
    are not reshuffled. The remaining key columns are collected into one array per group and must
    have low cardinality within it, like the dates of a series. Nulls never match.
    """
    remaining_cols = [name for name in on if name not in group_cols]
    if not remaining_cols:
        return facts.join(keys, list(on), "left_semi" if keep_matches else "left_anti")
    subkey = (
        struct(*remaining_cols) if len(remaining_cols) > 1 else col(remaining_cols[0])
    )
    subkeys_by_group = (
        keys.select(*on)
        .dropna()
        .groupBy(*group_cols)
        .agg(collect_set(subkey).alias("_listed"))
    )
    is_match = coalesce(array_contains("_listed", subkey), lit(False))
    return (
        _join_keeping_column_order(facts, subkeys_by_group, group_cols, "left")
        .where(is_match == keep_matches)
        .drop("_listed")
    )


def flag_matches(facts: DataFrame, keys: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column marking facts whose key is in ``keys``, which must be unique."""
    joined = join_lookup(
        facts, keys.withColumn(output_col, lit(True)), keys.columns, "left"
    )
    return joined.withColumn(output_col, col(output_col).isNotNull())


def join_features(
    rows: DataFrame,
    features: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner-join a feature table with one row per key, suffixing overlapping non-key columns."""
    overlapping_cols = (set(rows.columns) & set(features.columns)) - set(on)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((rows, features), suffixes, strict=True)
    )
    return move_to_front(join_large(left, right, on), on)


def _add_salt(facts: DataFrame, salts: Column) -> DataFrame:
    return facts.withColumn("_salt", pmod(spark_partition_id(), salts))


def _replicate_per_salt(rows: DataFrame, salts: Column) -> DataFrame:
    return rows.withColumn("_salt", explode(sequence(lit(0), salts - 1)))


def _join_keeping_column_order(
    facts: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}")
    return move_to_front(facts.join(other, list(on), how), facts.columns)
