"""Data quality checks that find rows violating the assumptions of the feature jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    split,
    struct,
    to_json,
    when,
)

from panelcast.functions.values import column
from panelcast.operators.columns import explode_records
from panelcast.operators.holidays import LOCAL, NATIONAL, REGIONAL
from panelcast.operators.joins import flag_matches, join_large
from panelcast.operators.panel import PANEL_KEY, has_series_key
from panelcast.operators.stores import flag_known_stores
from panelcast.sources.files import materialize


@dataclass(frozen=True)
class ValidationResult:
    """A table, the rules it was validated against, and the violations found.

    Attributes:
        offences: The violated ``rule``, the invalid ``row`` as JSON, and the number of ``copies``
            of that row the entry represents. A row has one entry for each rule it violates.
    """

    rows: DataFrame
    rules: list[str]
    offences: DataFrame

    def __add__(self, other: ValidationResult) -> ValidationResult:
        violations = self.offences.unionByName(other.offences)
        return ValidationResult(self.rows, self.rules + other.rules, violations)


def check_rows(
    rows: DataFrame, rules: Mapping[str, Column], enriched: DataFrame | None = None
) -> ValidationResult:
    """Evaluate all rules in one pass. Each rule is a condition that is true for an invalid row.

    ``enriched`` is the same table with any additional columns the rules need.
    """
    failed_rules = concat_ws(
        ",", *(when(condition, rule) for rule, condition in rules.items())
    )
    flagged = (rows if enriched is None else enriched).withColumn(
        "_broken", failed_rules
    )
    violations = flagged.where(col("_broken") != "").select(
        explode(split("_broken", ",")).alias("rule"),
        _row_to_json(rows).alias("row"),
        lit(1).cast("bigint").alias("copies"),
    )
    return ValidationResult(rows, list(rules), violations)


def check_duplicate_keys(rows: DataFrame) -> ValidationResult:
    """Report duplicates per series and date, excluding one copy of the row with the highest id."""
    duplicate_keys = (
        rows.where(has_series_key())
        .groupBy(*PANEL_KEY)
        .agg(F.max("id").alias("_kept_id"), count("*").alias("_rows"))
        .where(col("_rows") > 1)
        .drop("_rows")
    )
    duplicate_count = count("*") - F.max((col("id") == col("_kept_id")).cast("int"))
    violations = (
        join_large(rows, materialize(duplicate_keys), PANEL_KEY)
        .groupBy(*map(column, rows.columns))
        .agg(duplicate_count.alias("copies"))
        .where(col("copies") > 0)
        .select(
            lit("repeated_key").alias("rule"), _row_to_json(rows).alias("row"), "copies"
        )
    )
    return ValidationResult(rows, ["repeated_key"], violations)


def check_series_rows(
    rows: DataFrame, stores: DataFrame, first: date, last: date, **further_rules: Column
) -> ValidationResult:
    """Check for null series keys, unknown stores, out-of-range dates and duplicate keys."""
    rules = {
        "null_key": ~has_series_key(),
        "unknown_store": col("store_nbr").isNotNull() & ~col("known_store"),
        "out_of_span": ~col("date").between(first, last),
        **further_rules,
    }
    return check_rows(
        rows, rules, flag_known_stores(rows, stores)
    ) + check_duplicate_keys(rows)


def check_history(
    history: DataFrame, stores: DataFrame, first: date, last: date
) -> ValidationResult:
    """Run the series checks on the sales history, plus checks for missing and negative sales."""
    sales = col("sales")
    return check_series_rows(
        history,
        stores,
        first,
        last,
        missing_sales=sales.isNull(),
        negative_sales=sales < 0,
    )


def check_stores(stores: DataFrame) -> ValidationResult:
    """Check that each store has a city, a state and a type."""
    is_incomplete = col("city").isNull() | col("state").isNull() | col("type").isNull()
    return check_rows(stores, {"missing_attribute": is_incomplete})


def check_holidays(events: DataFrame, stores: DataFrame) -> ValidationResult:
    """Check that locales are valid and that regional and local events match a store location."""
    scopes = [(REGIONAL, "state"), (LOCAL, "city")]
    locations = stores.select(
        explode_records(
            {"locale": locale, "locale_name": col(field)} for locale, field in scopes
        )
    )
    locale = col("locale")
    rules = {
        "bad_locale": locale.isNull() | ~locale.isin(NATIONAL, REGIONAL, LOCAL),
        "unmatched_place": locale.isin(REGIONAL, LOCAL) & ~col("has_store"),
    }
    return check_rows(
        events, rules, flag_matches(events, locations.distinct(), "has_store")
    )


def check_oil_quotes(quotes: DataFrame) -> ValidationResult:
    """Check that each quote has a price."""
    return check_rows(quotes, {"missing_price": col("barrel_price").isNull()})


def _row_to_json(rows: DataFrame) -> Column:
    return to_json(struct(*map(column, rows.columns)), {"ignoreNullFields": "false"})
