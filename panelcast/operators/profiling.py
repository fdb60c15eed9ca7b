"""Table profiling: shape, missing values, date coverage, value counts and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    inline,
    lit,
    struct,
    when,
)

from panelcast.functions.parsing import BOOLEAN, parse_integer, parse_number
from panelcast.functions.values import column, nan_to_null
from panelcast.operators.columns import explode_records
from panelcast.operators.numbering import add_row_numbers
from panelcast.sources.tables import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and missing value count, along with the table's shape.

    Null and NaN count as missing; empty strings do not. The table is scanned once.
    """
    dtypes = df.dtypes
    values = [
        nan_to_null(column(name)) if data_type in ("double", "float") else column(name)
        for name, data_type in dtypes
    ]
    counts = df.agg(
        count("*").alias("row_count"), array(*map(count, values)).alias("counts")
    )
    column_metadata = explode_records(
        {"column_name": name, "column_no": position, "data_type": data_type}
        for position, (name, data_type) in enumerate(dtypes, start=1)
    )
    present_count = element_at("counts", col("column_no"))
    return (
        counts.select(column_metadata, "*")
        .withColumns(
            {
                "column_count": lit(len(dtypes)),
                "missing": col("row_count") - present_count,
                "present": present_count,
            }
        )
        .drop("counts")
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Return the inferred type, missing value count and range of each raw string column.

    Empty fields and ``NaN`` count as missing. A column can be ``integer`` or ``boolean`` only if it
    has rows and no missing values. Otherwise it is ``float`` if all non-missing values are numeric,
    and ``text`` if not. The table is scanned once.
    """
    stats = [_text_column_stats(name, i) for i, name in enumerate(df.columns, start=1)]
    column_count = lit(len(stats)).alias("column_count")
    profile = df.agg(array(*stats).alias("figures")).select(inline("figures"))
    return profile.select(*profile.columns[:4], column_count, *profile.columns[4:])


def _text_column_stats(name: str, position: int) -> Column:
    text = when(~column(name).isin("", "NaN"), column(name))
    row_count = count("*")
    numeric_value = parse_number(text)
    inferred_type = (
        when((row_count > 0) & (count(parse_integer(text)) == row_count), "integer")
        .when((row_count > 0) & (count_if(text.rlike(BOOLEAN)) == row_count), "boolean")
        .when(count(numeric_value) == count(text), "float")
        .otherwise("text")
    )
    is_numeric = inferred_type.isin("integer", "float")
    is_text = inferred_type == "text"
    return struct(
        lit(name).alias("column_name"),
        lit(position).alias("column_no"),
        inferred_type.alias("inferred_type"),
        row_count.alias("row_count"),
        (row_count - count(text)).alias("missing"),
        when(is_numeric, F.min(numeric_value)).alias("min_number"),
        when(is_numeric, F.max(numeric_value)).alias("max_number"),
        when(is_text, F.min(text)).alias("min_text"),
        when(is_text, F.max(text)).alias("max_text"),
    )


def profile_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Return one row with the date range and the number of days present and absent within it."""
    span_days = coalesce(datediff(F.max(date_col), F.min(date_col)) + 1, lit(0))
    return (
        df.select(date_col)
        .distinct()
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            count(date_col).alias("days_present"),
            (span_days - count(date_col)).alias("days_absent"),
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value per column, with values cast to strings.

    ``place`` is 1 for a column's most frequent value; ties are broken in ascending string order.
    """
    combination_counts = df.groupBy(*map(column, columns)).agg(
        count("*").alias("_rows")
    )
    name_value_pairs = explode_records(
        {"column_name": name, "value": column(name).cast("string")} for name in columns
    )
    counts = (
        combination_counts.select(name_value_pairs, "_rows")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.sum("_rows").alias("row_count"))
    )
    ranked = add_row_numbers(counts, ["column_name", desc("row_count"), "value"])
    column_offsets = broadcast(
        ranked.groupBy("column_name").agg(F.min("row_no").alias("first"))
    )
    rank = (col("row_no") - col("first") + 1).cast("int")
    return ranked.join(column_offsets, "column_name").select(
        *counts.columns, rank.alias("place")
    )


def histogram(
    df: DataFrame, value_col: str, bins: int = 10, extremes: Sequence[float | None] = ()
) -> DataFrame:
    """Count values in equal-width bins between their minimum and maximum.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are
    returned. If all values are equal, the range is widened by 0.5 on each side; if there are no
    values, the result is empty. Pass a known minimum and maximum as ``extremes`` to save a scan.
    """
    value = nan_to_null(column(value_col).cast("double"))
    low, high = extremes or df.agg(F.min(value), F.max(value)).first()
    if low is None:
        schema = "bin int, lower_edge double, upper_edge double, row_count bigint"
        return create_small_dataframe(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = list(
        pairwise([low + i * (high - low) / bins for i in range(bins)] + [high])
    )
    # Compare against the edges directly so that boundary values fall into the correct bin.
    bin_conditions = [(value >= lower) & (value < upper) for lower, upper in edges[:-1]]
    bin_conditions.append(value >= edges[-1][0])
    return df.agg(array(*map(count_if, bin_conditions)).alias("counts")).select(
        explode_records(
            {
                "bin": i,
                "lower_edge": lower,
                "upper_edge": upper,
                "row_count": col("counts")[i],
            }
            for i, (lower, upper) in enumerate(edges)
        )
    )
