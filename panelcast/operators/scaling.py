"""Min-max scaling of numeric columns to [0, 1], using bounds that are fitted once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from panelcast.functions.values import column
from panelcast.sources import files


@dataclass(frozen=True)
class ColumnMinMaxScaler:
    """Scaler that stores each column's minimum and maximum, both ``None`` if it had no values.

    Unlike MLlib's scaler, this works on scalar columns, preserves nulls and maps a constant column
    to 0. Values outside the fitted bounds are scaled outside [0, 1].
    """

    bounds: Mapping[str, list[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ColumnMinMaxScaler:
        """Compute the bounds of all columns in one aggregation."""
        min_max_exprs = [array(F.min(col), F.max(col)) for col in map(column, columns)]
        return cls(dict(zip(columns, df.agg(*min_max_exprs).first(), strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ColumnMinMaxScaler:
        """Load the bounds written by ``save``."""
        return cls(files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bounds as a JSON file."""
        files.write_json(spark, path, dict(self.bounds))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled values."""
        return df.withColumns({name: self._scaled(name) for name in self.bounds})

    def _scaled(self, name: str) -> Column:
        low, high = self.bounds[name]
        if low is None:
            return lit(None).cast("double")
        return (column(name).cast("double") - float(low)) / (float(high - low) or 1.0)
