"""Build daily oil prices from quotes that skip weekends and holidays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from panelcast.operators.columns import move_to_front, rename_by_position
from panelcast.operators.gaps import date_spine, fill_gaps
from panelcast.operators.panel import SeriesSpec

QUOTES_SPEC = SeriesSpec(keys=(), value="quoted_price")


def build_daily_oil_prices(quotes: DataFrame, first: date, last: date) -> DataFrame:
    """Return one row per day in the date range with the quote, imputed prices and ``oil_change``.

    ``quotes`` must have two columns: date and price. Quotes outside the range are ignored.
    The series is filled in a single partition, which holds one row per day regardless of sales
    volume. Spark's warning about an unpartitioned window is therefore harmless here.
    """
    quotes = rename_by_position(quotes, ["date", QUOTES_SPEC.value], "oil_quotes")
    quotes_in_range = quotes.where(col("date").between(first, last))
    daily_quotes = date_spine(quotes.sparkSession, first, last).join(
        quotes_in_range, "date", "left"
    )
    price_change = col("oil_price") - QUOTES_SPEC.back("oil_price", 1)
    return fill_gaps(daily_quotes, "oil_price", QUOTES_SPEC).withColumn(
        "oil_change", price_change
    )


def add_oil_price(
    rows: DataFrame,
    quotes: DataFrame,
    first: date,
    last: date,
    with_change: bool = False,
) -> DataFrame:
    """Join ``oil_price`` and optionally ``oil_change`` by date. Both are null outside the range.

    The price table is broadcast, since it has only one narrow row per day.
    """
    price_cols = ["oil_price", "oil_change"] if with_change else ["oil_price"]
    prices = build_daily_oil_prices(quotes, first, last).select("date", *price_cols)
    return move_to_front(rows.join(broadcast(prices), "date", "left"), rows.columns)
