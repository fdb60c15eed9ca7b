"""Deterministic, size-bounded training samples, independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from panelcast.functions.values import column
from panelcast.llm.columns import text_of


@dataclass(frozen=True)
class LabelledSample:
    """Distinct ``rows`` (label, text, luck) and the positive rate before sampling (``share``)."""

    rows: DataFrame
    share: float


def luck(seed: int, *cols: Column) -> Column:
    """Hash the seed and columns to a deterministic pseudo-random sampling key in [0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / 2**53).alias("luck")


def sample_per_label(
    df: DataFrame, label_counts: Mapping[Any, int], quota: int
) -> DataFrame:
    """Return up to ``quota`` distinct rows per ``label`` with the lowest sampling key (``luck``).

    ``label_counts`` gives the row count of each label to sample. The scan is prefiltered to about
    twice the quota, so shuffle and task sizes do not grow with the table.
    """
    fractions = create_map(
        *(
            lit(item)
            for label, count in label_counts.items()
            for item in (label, 2 * quota / count)
        )
    )
    filtered_df = (
        df.where(col("luck") < fractions[col("label")]) if label_counts else df.limit(0)
    )
    return _limit_per_label(filtered_df.distinct(), quota)


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    doc_id: str,
    text: str,
    size: int,
    seed: int,
) -> LabelledSample:
    """Draw a stratified sample of at most ``size`` texts, up to half each for labels 0 and 1.

    Rows with a null id or any other label are ignored. Texts are deduplicated within each label.
    The ids are sampled first and broadcast, since there are at most ``size`` of them, so only
    sampled texts are shuffled.
    """
    labels_df = labels.where(column(doc_id).isNotNull()).select(
        column(doc_id).alias("id"),
        column(label).try_cast("int").alias("label"),
        luck(seed, column(doc_id)),
    )
    label_counts = dict(
        labels_df.where(col("label").isin(0, 1)).groupBy("label").count().collect()
    )
    sampled_ids_df = sample_per_label(labels_df, label_counts, size // 2).drop("luck")
    texts_df = docs.select(column(doc_id).alias("id"), text_of(text).alias("text"))
    sample_df = texts_df.join(broadcast(sampled_ids_df), "id").select(
        "label", "text", luck(seed, col("text"))
    )
    positive_rate = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
    return LabelledSample(
        _limit_per_label(sample_df.distinct(), size // 2), positive_rate
    )


def log_odds(positive_rate: float) -> float:
    """Return the prior log-odds to add to the logit of a model trained on balanced classes."""
    return math.log(positive_rate / (1 - positive_rate))


def _limit_per_label(df: DataFrame, quota: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("luck"))
    return df.withColumn("place", row_number).where(col("place") <= quota).drop("place")
