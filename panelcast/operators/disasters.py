"""A feature for the surge in demand that follows a natural disaster.

The holiday flag treats relief days like any other holiday and misses the weeks in which demand
returns to normal. This feature starts at 1 on the first day of a disaster and decays exponentially.
It is derived only from the calendar, so it cannot leak sales and is available for future dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from panelcast.operators.holidays import LOCAL, NATIONAL, REGIONAL, active_holidays
from panelcast.operators.joins import join_lookup

# Keywords that identify a disaster in an event description.
DISASTER_PATTERN = (
    r"(?i)\b(earthquake|storm|hurricane|typhoon|cyclone|flood|tsunami|wildfire|eruption|disaster)"
    r"s?\b"
)


@dataclass(frozen=True)
class DisasterEffect:
    """Detects disasters in the event calendar and computes their decaying effect.

    Attributes:
        event_type: The event type under which disasters are listed.
        pattern: A regular expression to search for in the event description.
        half_life_days: Half-life of the effect, in days.
        aftermath_days: Days the effect lasts after the final event date. Events in the same
            location at most this many days apart are treated as one disaster.
    """

    event_type: str = "Event"
    pattern: str = DISASTER_PATTERN
    half_life_days: float = 7.0
    aftermath_days: int = 21

    def affected_days(self, events: DataFrame) -> DataFrame:
        """Return the days since onset for each location and date in a disaster or its aftermath."""
        disasters = (
            active_holidays(events)
            .where(
                (col("type") == self.event_type)
                & col("description").rlike(self.pattern)
            )
            .select("locale", "locale_name", "date")
            .distinct()
        )
        location_window = Window.partitionBy("locale", "locale_name").orderBy("date")
        gap_days = datediff("date", lag("date").over(location_window))
        start_date = when(
            gap_days.isNull() | (gap_days > self.aftermath_days), col("date")
        )
        with_onset = disasters.withColumn("begins", start_date).withColumn(
            "onset", F.max("begins").over(location_window)
        )
        aftermath_dates = sequence("date", date_add("date", self.aftermath_days))
        return (
            with_onset.withColumn("date", explode(aftermath_dates))
            .groupBy("locale", "locale_name", "date")
            .agg(F.min(datediff("date", "onset")).alias("days"))
        )

    def add(self, df: DataFrame, events: DataFrame) -> DataFrame:
        """Add ``days_since_disaster`` and ``disaster_effect`` to rows with a date, state and city.

        Unaffected rows get null and 0 respectively. If disasters overlap, the most recent is used.
        """
        disasters_by_date = (
            self.affected_days(events)
            .groupBy("date")
            .agg(
                collect_list(struct("locale", "locale_name", "days")).alias(
                    "_disasters"
                )
            )
        )
        matching_disasters = F.filter(
            "_disasters",
            lambda event: (event.locale == NATIONAL)
            | ((event.locale == REGIONAL) & (event.locale_name == col("state")))
            | ((event.locale == LOCAL) & (event.locale_name == col("city"))),
        )
        decay = F.pow(lit(0.5), col("days_since_disaster") / self.half_life_days)
        return (
            join_lookup(df, disasters_by_date, ["date"], "left")
            .withColumn("days_since_disaster", array_min(matching_disasters["days"]))
            .withColumn("disaster_effect", coalesce(decay, lit(0.0)))
            .drop("_disasters")
        )
