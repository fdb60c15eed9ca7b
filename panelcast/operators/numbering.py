"""Assign globally ordered row numbers without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from panelcast.sources.files import materialize


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive row numbers starting at 0. ``order`` must have no ties.

    Rows are range-partitioned into roughly equal sizes, so a skewed date or store is spread over
    several tasks, and then numbered within each partition. Only per-partition statistics are
    collected, to compute the offsets. Range boundaries are sampled, so the partitioned data is
    materialized to give both steps the same partitions.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_rows = 0
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = cumulative_rows - first_position
        cumulative_rows += row_count
    row_number = col("_position") + lit(offsets).cast("array<bigint>")[col("_range")]
    return indexed.withColumn(output_col, row_number).drop("_range", "_position")
