"""Map national, regional and local holidays to the stores they apply to.

Every non-transferred calendar event counts as a holiday, regardless of type. Locales and location
names must match exactly, and multiple holidays on one date never produce duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    when,
)

from panelcast.operators.joins import join_lookup

NATIONAL = "National"
REGIONAL = "Regional"
LOCAL = "Local"
SCOPE_FLAGS = ("is_national", "is_regional", "is_local")


def active_holidays(events: DataFrame, locale: str | None = None) -> DataFrame:
    """Return the events not transferred to another date, optionally filtered by locale."""
    active = events.where(~col("transferred"))
    return active if locale is None else active.where(col("locale") == locale)


def add_holiday_scopes(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add the three scope flags and ``is_holiday`` to rows with a date, state and city.

    The calendar is aggregated to one row per date, so a single join covers all scopes.
    """
    locale = col("locale")
    locale_name = col("locale_name")
    holidays_by_date = (
        active_holidays(events)
        .groupBy("date")
        .agg(
            bool_or(locale == NATIONAL).alias("_national"),
            collect_set(when(locale == REGIONAL, locale_name)).alias("_states"),
            collect_set(when(locale == LOCAL, locale_name)).alias("_cities"),
        )
    )
    flagged = join_lookup(rows, holidays_by_date, ["date"], "left").withColumns(
        {
            "is_national": coalesce("_national", lit(False)),
            "is_regional": _listed("state", "_states"),
            "is_local": _listed("city", "_cities"),
        }
    )
    is_holiday = col("is_national") | col("is_regional") | col("is_local")
    return flagged.withColumn("is_holiday", is_holiday).drop(
        "_national", "_states", "_cities"
    )


def add_holiday_flag(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add a non-null ``is_holiday`` flag to rows with a date, state and city."""
    return add_holiday_scopes(rows, events).drop(*SCOPE_FLAGS)


def holidays_per_store(stores: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per store and holiday date, with the three scope flags.

    Each store is joined to arrays of its local, regional and national holiday dates, each bounded
    by the calendar length. The arrays are exploded last, so the result is never shuffled.
    """

    def aggregate_dates(locale: str, location_col: str) -> DataFrame:
        by_location = active_holidays(events, locale).groupBy(
            col("locale_name").alias(location_col)
        )
        return by_location.agg(collect_set("date").alias(f"{location_col}_days"))

    national_dates = active_holidays(events, NATIONAL).agg(collect_set("date"))
    store_holidays = stores.select("store_nbr", "state", "city")
    store_holidays = join_lookup(
        store_holidays, aggregate_dates(REGIONAL, "state"), ["state"], "left"
    )
    store_holidays = join_lookup(
        store_holidays, aggregate_dates(LOCAL, "city"), ["city"], "left"
    )
    store_holidays = store_holidays.withColumn("national_days", national_dates.scalar())
    scope_cols = dict(
        zip(SCOPE_FLAGS, ("national_days", "state_days", "city_days"), strict=True)
    )
    all_dates = array_distinct(
        concat(*(coalesce(dates_col, array()) for dates_col in scope_cols.values()))
    )
    return store_holidays.withColumn("date", explode(all_dates)).select(
        "store_nbr",
        "date",
        *(
            _listed("date", dates_col).alias(flag)
            for flag, dates_col in scope_cols.items()
        ),
    )


def _listed(value_col: str, array_col: str) -> Column:
    return coalesce(array_contains(array_col, col(value_col)), lit(False))
