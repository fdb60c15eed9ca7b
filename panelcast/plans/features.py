"""Jobs that derive time series features and build the training table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import stddev

from panelcast.functions.values import cap
from panelcast.models.forecast import frozen_features, in_horizon
from panelcast.models.layout import get_numeric_features
from panelcast.models.training_data import TrainingData, build_training_rows
from panelcast.operators import apply
from panelcast.operators.columns import drop_columns, move_to_end
from panelcast.operators.enrichment import (
    STORE_CATEGORICAL_COLUMNS,
    add_calendar_parts,
    load_or_fit_vocabulary,
)
from panelcast.operators.holidays import add_holiday_flag
from panelcast.operators.joins import join_features, filter_by_keys_in_groups
from panelcast.operators.panel import PANEL_KEY, SERIES_KEY, to_panel
from panelcast.operators.scaling import ColumnMinMaxScaler
from panelcast.operators.snapshots import carry_snapshot
from panelcast.operators.stores import add_store_attributes, filter_known_stores
from panelcast.operators.windows import TimeFeatures, add_rolling_medians, rolling
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.tables import Inputs

FLAG_COLUMNS = ("is_weekend", "is_holiday")


def time_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add lags and rolling means of sales to every panel row.

    Both count rows, not days. A mean includes the current row and is null unless its window is full.
    """
    panel = to_panel(Inputs(spark, data_dir).history)
    return TimeFeatures.of(settings).add(
        panel.select("id", *PANEL_KEY, "sales", "promo_lines")
    )


def leak_free_time_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add lags and rolling means over preceding rows only, to avoid target leakage."""
    return TimeFeatures.of(settings, include_current=False).add(
        _load_sales_panel(spark, data_dir)
    )


def calendar_day_time_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add lags and rolling means by calendar days instead of rows, for series with date gaps."""
    return (
        TimeFeatures.of(settings)
        .add_by_calendar(_load_sales_panel(spark, data_dir))
        .drop("sales")
    )


def rolling_median_stddev(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the exact median and the sample standard deviation of each full rolling window."""
    median_windows = {f"rolling_median_{size}_days": size for size in settings.windows}
    stddev_columns = {
        f"rolling_stddev_{size}_days": rolling(stddev, size)
        for size in settings.windows
    }
    df = add_rolling_medians(
        _load_sales_panel(spark, data_dir).withColumns(stddev_columns), median_windows
    )
    return df.select(*PANEL_KEY, *median_windows, *stddev_columns)


def attach_time_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each incoming update (``_x``) to the existing row (``_y``) and its time features."""
    updates = Inputs(spark, data_dir).updates
    matched_features = filter_by_keys_in_groups(
        time_features(spark, data_dir, settings), updates, PANEL_KEY, SERIES_KEY
    )
    return join_features(updates, matched_features, PANEL_KEY)


def frozen_horizon_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each series' time features from the last history day onto its requests in the horizon.

    The features are null for a series with no row on that exact date.
    """
    inputs = Inputs(spark, data_dir)
    requests = inputs.requests.where(in_horizon(settings)).select("id", *PANEL_KEY)
    snapshot = frozen_features(inputs.history, settings)
    return carry_snapshot(filter_known_stores(requests, inputs.stores), snapshot)


def capped_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature table for exploration, capping sales before computing window features."""
    inputs = Inputs(spark, data_dir)
    features = TimeFeatures.of(settings)
    capped = to_panel(inputs.history).withColumn("sales", cap("sales", settings.cap))
    with_stores = add_store_attributes(features.add(capped), inputs.stores)
    calendar_columns = ("is_holiday", "day_of_week", "is_weekend", "month")
    return add_calendar_parts(add_holiday_flag(with_stores, inputs.holidays)).select(
        "id",
        *PANEL_KEY,
        "sales",
        *STORE_CATEGORICAL_COLUMNS,
        *calendar_columns,
        *features.names,
    )


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the training table: enriched panel rows after the warm-up period, with a capped label.

    Writes the rows, vocabulary and ordered feature names to the ``training_table`` folder, which
    ``TrainingData.load`` reads. Each row lists its active indicators by name, using the
    ``vocabulary`` in ``out_dir``, which is fitted only if it does not already exist.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    inputs = Inputs(spark, data_dir)
    path = f"{folder}/training_table"
    data = TrainingData.build(
        inputs, settings, vocabulary=load_or_fit_vocabulary(inputs, folder)
    )
    replace(data, rows=data.vocabulary.add_names(data.rows)).save(path)
    df = drop_columns(
        TrainingData.load(spark, path, settings).rows, *STORE_CATEGORICAL_COLUMNS
    )
    return move_to_end(df, [*TimeFeatures.of(settings).names, "label"])


def features_and_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the training features and label, with missing feature values imputed.

    ``features`` is an array in the order of the feature list that ``training_table`` saves.
    """
    data = TrainingData.build(Inputs(spark, data_dir), settings)
    features = vector_to_array("features").alias("features")
    return data.layout.add_vector(data.rows).select(*PANEL_KEY, features, "label")


def min_max_scaled_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Min-max scale the numeric training features, excluding flags, to the range [0, 1].

    Saves the bounds to ``feature_bounds.json`` for reuse on new data via ``ColumnMinMaxScaler.load``.
    """
    df = build_training_rows(Inputs(spark, data_dir), settings)
    numeric_columns = [
        name for name in get_numeric_features(df) if name not in FLAG_COLUMNS
    ]
    df = files.materialize(df.select(*PANEL_KEY, *numeric_columns))
    scaler = ColumnMinMaxScaler.fit(df, numeric_columns)
    scaler.save(
        spark, f"{files.resolve_output_folder(spark, out_dir)}/feature_bounds.json"
    )
    return scaler.apply(df)


def map_sales_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cap each sales value using ``map_values``, which accepts any scalar function."""
    mapped = apply.map_values("sales", apply.at_most, limit=settings.cap)
    return Inputs(spark, data_dir).history.select("id", "sales", mapped.alias("mapped"))


def per_series_apply(
    spark: SparkSession, data_dir: str, alpha: float = 0.3
) -> DataFrame:
    """Exponentially smooth each series using ``apply_per_series``, which accepts any function."""
    schema = "store_nbr bigint, family string, date date, sales double, row_no int, smoothed double"
    panel = _load_sales_panel(spark, data_dir)
    return apply.apply_per_series(
        panel, apply.smooth_exponentially, schema, alpha=alpha
    )


def _load_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_panel(Inputs(spark, data_dir).history).select(*PANEL_KEY, "sales")
