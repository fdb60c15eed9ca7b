"""Apply user-defined Python functions to values or whole series in Arrow batches.

Use these for logic that has no native Spark expression. The built-in features never use them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType, StructType

from panelcast.operators.panel import SALES_SPEC, SeriesSpec

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_values(
    value: Column | str,
    func: Callable[..., Any],
    return_type: DataType | str = "double",
    /,
    **kwargs: Any,
) -> Column:
    """Apply ``func(value, **kwargs)`` to each value of a column.

    Nulls are also passed to the function: as NaN for numeric columns, otherwise as ``None``.
    """
    bound_func = partial(func, **kwargs)

    def map_batch(values: pd.Series) -> pd.Series:
        return values.map(bound_func)

    return pandas_udf(map_batch, return_type)(value)


def apply_per_series(
    panel: DataFrame,
    func: Callable[..., pd.DataFrame],
    schema: StructType | str,
    /,
    series: SeriesSpec = SALES_SPEC,
    **kwargs: Any,
) -> DataFrame:
    """Call ``func(rows, **kwargs)`` on each series, passed as a pandas DataFrame sorted by date.

    The function may return any number of rows matching ``schema``. The input must be a panel
    (at most one row per series and day), not raw reports. Series are short, so many of them
    share one Arrow batch to reduce transfer overhead.
    """
    keys = list(series.keys)
    bound_func = partial(func, **kwargs)

    def apply_to_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for complete_series in _split_into_series(batches, keys):
            results = [
                result for result in map(bound_func, complete_series) if len(result)
            ]
            if results:
                yield pd.concat(results, ignore_index=True)

    sorted_df = panel.repartition(*keys).sortWithinPartitions(*keys, series.time)
    return sorted_df.mapInPandas(apply_to_batches, schema)


def _split_into_series(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[list[pd.DataFrame]]:
    """Split sorted batches by key, buffering the last series as it may span batches."""
    pending = None
    for batch in batches:
        rows = (
            batch if pending is None else pd.concat([pending, batch], ignore_index=True)
        )
        starts = np.flatnonzero(~rows.duplicated(keys))
        *complete_series, pending = (
            rows.iloc[start:end].reset_index(drop=True)
            for start, end in pairwise([*starts, None])
        )
        yield complete_series
    if pending is not None:
        yield [pending]


def at_most(value: float, limit: float) -> float:
    """Cap a value at ``limit``, returning ``limit`` for NaN. An example for ``map_values``."""
    return limit if math.isnan(value) else min(value, limit)


def smooth_exponentially(rows: pd.DataFrame, alpha: float) -> pd.DataFrame:
    """Add row numbers and exponentially smoothed sales. An example for ``apply_per_series``.

    Where sales are missing, the previous smoothed value is carried forward.
    """
    level = rows["sales"].ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
    return rows.assign(row_no=rows.index + 1, smoothed=level)
