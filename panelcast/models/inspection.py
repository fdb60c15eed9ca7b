"""Feature profiling and feature importance ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from panelcast.functions.statistics import pearson_corr
from panelcast.functions.values import column
from panelcast.models.layout import get_numeric_features
from panelcast.models.regression import SalesModel
from panelcast.models.training_data import TrainingData
from panelcast.operators.columns import explode_records
from panelcast.sources.files import materialize
from panelcast.sources.tables import create_small_dataframe


def profile_features(data: TrainingData) -> DataFrame:
    """Compute each feature's non-null count, null count, mean and correlation with the label.

    The data is scanned once. Indicators are never expanded into 0/1 columns, because their
    statistics can be derived from each category's row count and mean label.
    """
    numeric_features = get_numeric_features(data.rows)
    label = col("label")
    records = [
        {"feature": name, "value": column(name).cast("double")}
        for name in ["label", *numeric_features]
    ]
    records += [
        {"feature": get("indicators", index), "value": 1.0}
        for index in range(len(data.vocabulary.columns))
    ]
    stats_df = materialize(
        data.vocabulary.add_names(data.rows)
        .select("label", explode_records(records))
        .groupBy("feature")
        .agg(
            count("*").alias("rows"),
            count("value").alias("present"),
            avg("value").alias("mean"),
            pearson_corr(col("value"), label).alias("correlation"),
            avg(label).alias("label_mean"),
            stddev_pop(label).alias("label_spread"),
        )
    )

    # The label's correlation with itself is null only if the label is constant.
    stddev = when(col("correlation").isNotNull(), col("label_spread"))
    label_stats = (
        stats_df.where("feature = 'label'").select("rows", "label_mean", stddev).first()
    )
    row_count, label_mean, label_stddev = map(lit, label_stats or (0, None, None))
    is_indicator = col("position") >= len(numeric_features)
    frequency = coalesce("rows", lit(0))
    non_null_count = when(is_indicator, row_count).otherwise(
        coalesce("present", lit(0))
    )
    standardized_diff = (col("label_mean") - label_mean) / label_stddev
    indicator_corr = standardized_diff * sqrt(
        try_divide(frequency, row_count - frequency)
    )
    return (
        data.features()
        .join(stats_df, "feature", "left")
        .select(
            "feature",
            non_null_count.alias("present"),
            (row_count - non_null_count).alias("missing"),
            when(is_indicator, try_divide(frequency, row_count))
            .otherwise(col("mean"))
            .alias("mean"),
            when(is_indicator, indicator_corr)
            .otherwise(col("correlation"))
            .alias("label_correlation"),
        )
    )


def rank_importances(spark: SparkSession, model: SalesModel) -> DataFrame:
    """Rank a tree model's features by importance (share of error reduction), highest first."""
    importances = zip(
        model.layout.names, model.regressor.featureImportances.toArray(), strict=True
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (name, float(importance), rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, place int"
    )
