"""Calendar features derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, month, trunc, weekday, year

SATURDAY = 5


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(date_col)


def weekend_flag(date_col: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (day_of_week(date_col) >= SATURDAY).cast("int")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return calendar feature expressions keyed by name, for ``DataFrame.withColumns``."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "day_of_week": day_of_week(date_col),
        "is_weekend": weekend_flag(date_col),
    }
