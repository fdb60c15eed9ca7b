"""Jobs that join stores, holidays and oil prices onto sales rows and encode categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.columns import add_constants, drop_columns, move_to_front
from panelcast.operators.disasters import DisasterEffect
from panelcast.operators.enrichment import (
    STORE_CATEGORICAL_COLUMNS,
    add_calendar_parts,
    build_enrichment_pipeline,
    fit_vocabulary,
    load_or_fit_vocabulary,
)
from panelcast.operators.holidays import add_holiday_scopes, holidays_per_store
from panelcast.operators.oil import add_oil_price, build_daily_oil_prices
from panelcast.operators.panel import PANEL_KEY, SERIES_KEY, has_series_key, to_panel
from panelcast.operators.sizing import repartition_if_small
from panelcast.operators.stores import add_store_attributes
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.schemas import SALES_HISTORY
from panelcast.sources.tables import Inputs


def enrich_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich sales rows with store, calendar, holiday, oil price and one-hot features.

    Keeps duplicates, drops rows with unknown stores and passes extra columns through. Writes
    ``vocabulary`` and ``enriched_history``, whose ``one_hot`` vector has a 0/1 value at each
    indicator's ``feature_no``. The result omits the vector and lists the active indicators.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    inputs = Inputs(spark, data_dir)
    history = drop_columns(
        move_to_front(inputs.history, list(SALES_HISTORY.columns)), "id"
    )
    return _write_enriched(history, inputs, settings, folder, "enriched_history")


def enrich_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich forecast requests with the same features as the history, setting sales to 0.

    Uses the ``vocabulary`` in ``out_dir`` fitted on the history, so categories that appear
    only in the requests add no features. Writes ``enriched_requests``.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    inputs = Inputs(spark, data_dir)
    requests = move_to_front(
        add_constants(inputs.requests, sales=0.0), list(SALES_HISTORY.columns)
    )
    return _write_enriched(requests, inputs, settings, folder, "enriched_requests")


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary that maps the history's categorical values to one-hot features.

    Saves the ``vocabulary`` table, which later runs with the same ``out_dir`` reuse.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    return load_or_fit_vocabulary(Inputs(spark, data_dir), folder).table


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each series as 0/1 columns, for tools that do not support vectors.

    The encoding depends only on store and family, so one row per series can be joined to any table.
    The vocabulary is fitted on known stores; for unknown stores, only the family can be encoded.
    """
    inputs = Inputs(spark, data_dir)
    series_keys = files.materialize(inputs.history.select(*SERIES_KEY).distinct())
    series = add_store_attributes(
        series_keys.where(has_series_key()), inputs.stores, keep_unknown=True
    )
    categoricals = series.select(*SERIES_KEY, *STORE_CATEGORICAL_COLUMNS)
    encoded = fit_vocabulary(series_keys, inputs.stores).add_columns(categoricals)
    return drop_columns(encoded, *STORE_CATEGORICAL_COLUMNS)


def store_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unencoded store attributes onto sales rows for reporting, dropping unknown stores."""
    inputs = Inputs(spark, data_dir)
    return add_store_attributes(inputs.history, inputs.stores)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month, day, day of week and weekend flag to each sales row."""
    return add_calendar_parts(Inputs(spark, data_dir).history)


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales rows that fall on a national, regional or local holiday.

    Rows with a null or unknown store have no city or state, so they match only national holidays.
    """
    inputs = Inputs(spark, data_dir)
    with_stores = add_store_attributes(inputs.history, inputs.stores, keep_unknown=True)
    df = with_stores.select("id", "date", "store_nbr", "city", "state")
    return add_holiday_scopes(df, inputs.holidays)


def oil_daily_filled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill gaps in the oil quotes to get daily prices, keeping the intermediate fill columns."""
    quotes = Inputs(spark, data_dir).oil_quotes
    return build_daily_oil_prices(
        quotes, settings.first_day, settings.horizon_end
    ).drop("oil_change")


def oil_change_enrich(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the gap-filled oil price and its day-over-day change to each sales row."""
    inputs = Inputs(spark, data_dir)
    history = inputs.history.select("id", "date", "store_nbr", "family")
    date_range = (settings.first_day, settings.horizon_end)
    return add_oil_price(history, inputs.oil_quotes, *date_range, with_change=True)


def store_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which each store has a national, regional or local holiday."""
    inputs = Inputs(spark, data_dir)
    return holidays_per_store(inputs.stores, inputs.holidays)


def disaster_effect_feature(
    spark: SparkSession, data_dir: str, effect: DisasterEffect | None = None
) -> DataFrame:
    """Add the days since a disaster hit the store, and its decaying effect, to each panel row.

    ``Settings(disaster_feature=True)`` adds the same two columns to every model's features.
    """
    inputs = Inputs(spark, data_dir)
    with_stores = add_store_attributes(to_panel(inputs.history), inputs.stores)
    with_effect = (effect or DisasterEffect()).add(with_stores, inputs.holidays)
    return with_effect.select(
        *PANEL_KEY, "sales", "days_since_disaster", "disaster_effect"
    )


@files.frees_scratch
def _write_enriched(
    rows: DataFrame, inputs: Inputs, settings: Settings, folder: str, name: str
) -> DataFrame:
    pipeline = build_enrichment_pipeline(
        inputs, settings, load_or_fit_vocabulary(inputs, folder)
    )
    enriched = pipeline.transform(repartition_if_small(rows))
    return files.write_table(enriched, f"{folder}/{name}").drop("one_hot")
