"""Helpers for referencing input columns by name and applying Arrow UDFs to batches of text."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.functions.values import column
from panelcast.sources.files import ship_package

SLICE_BYTES = 4 << 20


def text_of(name: str) -> Column:
    """Return the named column as a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def row_key(id_col: str, text_col: str, *scope_cols: str) -> Column:
    """Build a 128-bit join key from hashes of the id and the text.

    The key distinguishes rows with null or duplicate ids unless their texts also match.
    ``scope_cols`` are hashed as part of the id. The key is cast to the type it has when read back
    from a table. Otherwise, joining computed and stored keys would cast one side and force another
    shuffle, even if that side is already partitioned by the key.
    """
    hashes = struct(
        xxhash64(*map(column, (id_col, *scope_cols))), xxhash64(column(text_col))
    )
    return hashes.cast("struct<id: long, text: long>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def map_texts(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: pa.DataType,
    texts: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``function(texts, *extra_cols)`` as a UDF that maps Arrow arrays to an Arrow array.

    Each call receives about ``SLICE_BYTES`` of text, or a single longer text, so memory usage is
    independent of Spark's batch size. The function and any model it holds are broadcast, so they
    are sent to each worker only once.
    """
    ship_package(spark)
    broadcast_function = spark.sparkContext.broadcast(function)

    def map_batch(*arrays: pa.Array) -> pa.Array:
        sliced_args = (
            [array[row_slice] for array in arrays]
            for row_slice in text_slices(arrays[0])
        )
        return pa.concat_arrays(
            [broadcast_function.value(*args) for args in sliced_args]
        )

    return arrow_udf(map_batch, from_arrow_type(return_type))(texts, *extra_cols)


def text_slices(texts: pa.Array) -> list[slice]:
    """Split a batch into slices of about ``SLICE_BYTES`` without splitting any individual text."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]
