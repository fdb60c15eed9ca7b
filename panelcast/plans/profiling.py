"""Jobs that profile the input tables and features, and spot-check feature engineering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    greatest,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from panelcast.models.inspection import profile_features
from panelcast.models.training_data import TrainingData
from panelcast.operators import gaps, profiling
from panelcast.operators.columns import (
    head,
    filter_on_date,
    union_by_name,
    tail,
    filter_through_date,
)
from panelcast.operators.encoding import CATEGORICAL_COLUMNS
from panelcast.operators.holidays import add_holiday_flag
from panelcast.operators.panel import PANEL_KEY, SERIES_KEY, has_series_key, to_panel
from panelcast.operators.snapshots import snapshot
from panelcast.operators.stores import (
    add_store_attributes,
    flag_known_stores,
    filter_known_stores,
)
from panelcast.operators.windows import TimeFeatures
from panelcast.plans.features import capped_feature_table
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import csv_files
from panelcast.sources.schemas import FORECAST_INPUTS
from panelcast.sources.tables import Inputs, create_small_dataframe

REPORTS_PER_ROW = 16


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the five input tables."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        _add_table_name(table.name, profiling.profile_columns(inputs.read(table)))
        for table in FORECAST_INPUTS
    )


def profile_unknown_csv(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> DataFrame:
    """Profile the shape, types, missing values and ranges of CSV files with an unknown schema.

    ``data_dir`` is either a single table (a file or folder named ``*.csv``) or a folder of such
    tables. Each must have a header row. Set ``multiline`` if fields contain line breaks.
    """
    return union_by_name(
        _add_table_name(
            name, profiling.profile_text(csv_files.read_text(spark, path, multiline))
        )
        for name, path in csv_files.find_tables(spark, data_dir).items()
    )


def null_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the exploratory feature table to find nulls introduced by joins and windows."""
    return profiling.profile_columns(capped_feature_table(spark, data_dir, settings))


def date_spine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the series count and total sales for every day of the history, to expose outages."""
    daily_totals = (
        to_panel(Inputs(spark, data_dir).history)
        .groupBy("date")
        .agg(
            F.count("*").alias("series_reporting"), F.sum("sales").alias("total_sales")
        )
    )
    spine = gaps.date_spine(spark, settings.first_day, settings.last_history_day)
    return spine.join(daily_totals, "date", "left").fillna(0)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and number of missing days for each input with a date column."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        _add_table_name(table.name, profiling.profile_dates(inputs.read(table), name))
        for table in FORECAST_INPUTS
        for name, data_type in table.columns.items()
        if data_type == "date"
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales rows of known stores per family, city, state, type and holiday flag."""
    inputs = Inputs(spark, data_dir)
    df = add_holiday_flag(
        add_store_attributes(inputs.history, inputs.stores), inputs.holidays
    )
    return profiling.value_counts(df, [*CATEGORICAL_COLUMNS, "is_holiday"])


def inspect_holiday_day(
    spark: SparkSession, data_dir: str, day: date = date(2017, 7, 25), count: int = 10
) -> DataFrame:
    """Return a day's first sales rows with their city and state, to spot-check the holiday flag."""
    inputs = Inputs(spark, data_dir)
    with_stores = add_store_attributes(
        filter_on_date(inputs.history, day), inputs.stores
    )
    flagged = add_holiday_flag(with_stores, inputs.holidays)
    return head(
        flagged.select("id", "date", "city", "state", "is_holiday"), count, ["id"]
    )


def last_feature_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 4
) -> DataFrame:
    """Return the last reported panel rows of known stores, to spot-check the time features.

    The keys are selected first, so the window functions run over at most ``count`` series.
    """
    inputs = Inputs(spark, data_dir)
    features = TimeFeatures.of(settings)
    reports = filter_known_stores(inputs.history.where(has_series_key()), inputs.stores)
    latest_keys = broadcast(_get_latest_panel_keys(reports, count))
    panel = to_panel(inputs.history.join(latest_keys, list(SERIES_KEY), "left_semi"))
    features_df = features.add(panel).select("id", *PANEL_KEY, "sales", *features.names)
    sorted_rows = tail(features_df, count, ["id"]).agg(
        sort_array(collect_list(struct("*")))
    )
    numbered = sorted_rows.toDF("rows").select(posexplode("rows"))
    return numbered.select((col("pos") + 1).alias("row_no"), "col.*")


def request_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each requested series has a known store, history and a feature snapshot.

    ``status`` is the first failed check, or ``ready`` if all checks pass.
    """
    inputs = Inputs(spark, data_dir)
    features = TimeFeatures.of(settings)
    requested = inputs.requests.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("requests"), count_distinct("date").alias("days")
    )
    history = filter_through_date(inputs.history, settings.last_history_day)
    last_dates = history.groupBy(*SERIES_KEY).agg(
        F.max("date").alias("last_history_date")
    )
    snapshot_df = snapshot(history, settings.last_history_day, features)
    latest = last_dates.join(snapshot_df, list(SERIES_KEY), "left")
    status = (
        when(~has_series_key(), "null_key")
        .when(~col("known_store"), "unknown_store")
        .when(col("last_history_date").isNull(), "no_history")
        .when(col("last_history_date") < settings.last_history_day, "no_snapshot")
        .when(greatest(*map(isnull, features.names)), "incomplete_features")
        .otherwise("ready")
    )
    joined = flag_known_stores(
        requested.join(latest, list(SERIES_KEY), "left"), inputs.stores
    )
    return joined.select(
        *requested.columns, "last_history_date", status.alias("status")
    )


def training_feature_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the completeness, mean and label correlation of every model feature."""
    return profile_features(TrainingData.build(Inputs(spark, data_dir), settings))


def _get_latest_panel_keys(reports: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` distinct panel keys with the highest report ids, without a shuffle.

    Keys are taken from the most recent reports. If revisions leave too few distinct keys, the
    scan is repeated excluding the keys already found, so it takes at most ``count`` passes.
    """
    schema = reports.select(*PANEL_KEY).schema
    keys = []
    while len(keys) < count:
        seen_keys = broadcast(
            create_small_dataframe(reports.sparkSession, keys, schema)
        )
        remaining = reports.join(seen_keys, list(PANEL_KEY), "left_anti").orderBy(
            desc("id")
        )
        new_keys = remaining.select(*PANEL_KEY).take(REPORTS_PER_ROW * count)
        if not new_keys:
            break
        keys += dict.fromkeys(new_keys)
    return create_small_dataframe(reports.sparkSession, keys[:count], schema)


def _add_table_name(name: str, profile_df: DataFrame) -> DataFrame:
    return profile_df.select(lit(name).alias("table_name"), "*")
