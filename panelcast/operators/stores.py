"""Joins to the store dimension, which grows with the chain and may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.operators.joins import flag_matches, join_lookup


def add_store_attributes(
    rows: DataFrame, stores: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Join all store columns. Unmatched rows are dropped, or get nulls with ``keep_unknown``."""
    return join_lookup(rows, stores, ["store_nbr"], "left" if keep_unknown else "inner")


def filter_known_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the rows whose store exists in ``stores``."""
    return join_lookup(rows, stores.select("store_nbr"), ["store_nbr"], "left_semi")


def flag_known_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep all rows and add ``known_store``, which is false if the store is null or unmatched."""
    return flag_matches(rows, stores.select("store_nbr"), "known_store")
