"""Size-based broadcast and partitioning decisions, mostly using Spark's optimizer estimates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from panelcast.sources.files import cached

LARGE_BYTES = 32 << 20
ROWS_PER_TASK = 300_000
MAX_ROWS_PER_TASK = 4_000_000
SAMPLE_SHARE = 0.001
# Up to this many partitions, Spark writes shuffle output without buffering rows.
UNBUFFERED_TASKS = 200
# Measured as size on disk; an in-memory hash table of the rows is roughly 20x larger.
HELD_BYTES_PER_TASK = 4 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return _get_sql_conf(rows).numShufflePartitions()


def estimate_in_memory_partitions(rows: DataFrame, copies: int) -> int:
    """Estimate the partitions needed to hold ``copies`` copies of a table in memory; 0 if unknown.

    The size estimate of a derived table can be far too high, so it is never used to add partitions.
    """
    file_bytes = _get_file_size_bytes(rows)
    needed = (
        max(file_bytes or 0, estimate_size_bytes(rows)) * copies // HELD_BYTES_PER_TASK
        + 1
    )
    return (
        needed
        if file_bytes is not None or needed <= estimate_shuffle_partitions(rows)
        else 0
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is too small for its scan to use them all.

    This is worthwhile before expensive per-row work. Large tables are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(rows)
        < parallelism * _get_sql_conf(rows).filesOpenCostInBytes()
    )
    return rows.repartition(parallelism) if is_small else rows


def repartition_if_large(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large table by nearly unique keys before aggregating on those keys.

    Otherwise, partial aggregation makes each scan task build a hash table of its entire split,
    which is roughly 20x the file size, combines very few rows and spills. Partial aggregation is
    kept for small tables, and when a sample shows a hot key exceeding one partition's share of rows.
    """
    num_partitions, _ = _estimate_partitions_and_skew(rows, keys)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def reduce_in_groups(
    rows: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    post_shuffle_reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce to one row per key, partitioning a large table by ``group_keys``.

    Like ``repartition_if_large``, but on a subset of the keys, so that windows over the groups
    reuse the same bounded-size partitions without another shuffle. Skewed groups that would fill
    over half a partition are pre-aggregated across all tasks first. ``post_shuffle_reduce_fn`` is
    the equivalent of ``reduce_fn`` for repartitioned rows, and must also accept its output.
    """
    num_partitions, skewed_hashes = _estimate_partitions_and_skew(
        rows, keys, group_keys
    )
    if not num_partitions:
        return reduce_fn(rows)
    if skewed_hashes:
        is_skewed = xxhash64(*group_keys).isin(skewed_hashes)
        rows = rows.where(~is_skewed).unionByName(reduce_fn(rows.where(is_skewed)))
    return post_shuffle_reduce_fn(rows.repartition(num_partitions, *group_keys))


def _estimate_partitions_and_skew(
    rows: DataFrame, keys: Sequence[str], group_keys: Sequence[str] = ()
) -> tuple[int, list[int]]:
    """Return the partition count (0 to skip repartitioning) and the hashes of skewed groups.

    Both come from one sample, since sampling requires a full table scan.
    """
    if rows.isStreaming or estimate_size_bytes(rows) < LARGE_BYTES:
        return 0, []
    with cached(rows.select(*keys).sample(SAMPLE_SHARE, seed=0)) as sample:
        sample_size, max_key_count = (
            sample.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        estimated_rows = int((sample_size or 0) / SAMPLE_SHARE)
        target = estimated_rows // ROWS_PER_TASK
        num_partitions = min(
            target,
            max(
                estimate_shuffle_partitions(rows),
                UNBUFFERED_TASKS,
                estimated_rows // MAX_ROWS_PER_TASK,
            ),
        )
        if (
            target <= rows.sparkSession.sparkContext.defaultParallelism
            or max_key_count * num_partitions > sample_size
        ):
            return 0, []
        if not group_keys:
            return num_partitions, []
        skewed = (
            sample.groupBy(*group_keys)
            .count()
            .where(col("count") * 2 * num_partitions > sample_size)
        )
        return num_partitions, [
            key_hash for (key_hash,) in skewed.select(xxhash64(*group_keys)).collect()
        ]


def _get_file_size_bytes(rows: DataFrame) -> int | None:
    """Return the file size if the plan only projects or filters one stored table, else ``None``."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        int(plan.stats().sizeInBytes())
        if plan.nodeName() == "LogicalRelation"
        else None
    )


def _get_sql_conf(rows: DataFrame) -> Any:
    return rows.sparkSession._jsparkSession.sessionState().conf()
