"""One-hot encoding with a vocabulary that is fitted once and then applied to any DataFrame."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from panelcast.errors import InputError
from panelcast.functions.values import column, quoted
from panelcast.operators.joins import join_lookup
from panelcast.operators.numbering import add_row_numbers
from panelcast.sources import files

CATEGORICAL_COLUMNS = ("family", "city", "state", "type")
VOCABULARY_SCHEMA = "column_name string, value string, dropped boolean, indicator string, feature_no int"


@dataclass(frozen=True)
class Vocabulary:
    """The distinct ``values`` of each categorical column, held in a DataFrame of any size.

    Indicators are named like ``type_B`` and indexed by column, then by value in code point order.
    Each column's first value is dropped as the reference category, since the others imply it. The
    reference category, nulls and unseen values are all encoded as zeros.
    """

    values: DataFrame
    columns: Sequence[str] = CATEGORICAL_COLUMNS

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> Vocabulary:
        """Find the distinct non-null values of all ``columns`` in a single aggregation."""
        unpivoted = df.unpivot([], list(columns), "column_name", "value")
        return cls(unpivoted.dropna().distinct(), columns)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> Vocabulary:
        """Load a vocabulary written by ``save``."""
        return cls(spark.read.schema(VOCABULARY_SCHEMA).parquet(path), columns)

    def save(self, path: str) -> None:
        """Write the vocabulary as a Parquet table."""
        files.write_table(self.table, path)

    @cached_property
    def table(self) -> DataFrame:
        """One ``VOCABULARY_SCHEMA`` row per value. Indexing collects one offset per column."""
        if "feature_no" in self.values.columns:
            return self.values
        column_position = array_position(lit(list(self.columns)), col("column_name"))
        numbered = add_row_numbers(self.values, [column_position, "value"])
        offsets = [
            offset
            for _, offset in numbered.groupBy("column_name").min("row_no").collect()
        ]
        is_feature = ~col("row_no").isin(offsets)
        num_dropped_before = sum(
            (col("row_no") > offset).cast("int") for offset in offsets
        )
        return numbered.select(
            "column_name",
            "value",
            (~is_feature).alias("dropped"),
            when(is_feature, concat_ws("_", "column_name", "value")).alias("indicator"),
            when(is_feature, col("row_no") - num_dropped_before)
            .cast("int")
            .alias("feature_no"),
        )

    @property
    def indicators(self) -> DataFrame:
        """The vocabulary rows used as features, excluding the reference categories."""
        return self.table.where(~col("dropped"))

    def collect(self) -> dict[str, list[str]]:
        """Collect each column's sorted values, since a model needs its full feature list.

        Like the model itself, the result must fit within ``spark.driver.maxResultSize``.
        """
        entries = self.values.select("column_name", "value").collect()
        return {
            name: sorted(v for col_name, v in entries if col_name == name)
            for name in self.columns
        }

    def look_up(self, df: DataFrame) -> DataFrame:
        """Join the feature index for each categorical column in ``df``, unless already present.

        The ``add_*`` methods call this automatically. Calling it first on a small table, such as
        the store dimension, avoids running these joins on the fact table.
        """
        for name, index_col in self._helpers.items():
            if name in df.columns and index_col not in df.columns:
                entries = self.indicators.where(col("column_name") == name)
                index_lookup = entries.select("value", "feature_no").toDF(
                    name, index_col
                )
                df = join_lookup(df, index_lookup, [name], "left")
        return df

    def add_names(self, df: DataFrame) -> DataFrame:
        """Add ``indicators``, a compact encoding listing the names of a row's active features."""
        return self._add(df, indicators=self._names())

    def add_vector(self, df: DataFrame) -> DataFrame:
        """Add ``indicators`` and ``one_hot``, a sparse ML vector with a 0/1 entry per indicator.

        Only non-zero entries are stored, so row size is independent of vocabulary size.
        """
        indices = array(
            *(coalesce(index_col, lit(-1)) for index_col in self._helpers.values())
        )
        one_hot = _to_sparse_vector(array_remove(indices, -1), self.indicators.count())
        return self._add(df, indicators=self._names(), one_hot=one_hot)

    def add_columns(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 column per indicator. This collects the indicator names to the driver.

        Spark column names are case-insensitive, so names that differ only in case are suffixed
        with ``#`` and their feature index.
        """
        entries = sorted(
            self.indicators.select("feature_no", "indicator", "column_name").collect()
        )
        indicator_counts = Counter(name.lower() for _, name, _ in entries)
        names = [
            name if indicator_counts[name.lower()] == 1 else f"{name}#{index}"
            for index, name, _ in entries
        ]
        column_counts = Counter(name.lower() for name in [*df.columns, *names])
        if collisions := [name for name in names if column_counts[name.lower()] > 1]:
            raise InputError(f"the indicators {collisions} would replace other columns")
        indicator_exprs = [
            f"IF({quoted(self._helpers[col_name])} = {index}, 1Y, 0Y) AS {quoted(name)}"
            for (index, _, col_name), name in zip(entries, names, strict=True)
        ]
        return (
            self.look_up(df)
            .selectExpr("*", *indicator_exprs)
            .drop(*self._helpers.values())
        )

    @property
    def _helpers(self) -> dict[str, str]:
        return {
            name: f"_feature_no_{position}"
            for position, name in enumerate(self.columns)
        }

    def _names(self) -> Column:
        names = [
            when(isnull(index_col), "").otherwise(concat(lit(f"{name}_"), column(name)))
            for name, index_col in self._helpers.items()
        ]
        return array_remove(array(*names), "")

    def _add(self, df: DataFrame, **encoded_cols: Column) -> DataFrame:
        return self.look_up(df).withColumns(encoded_cols).drop(*self._helpers.values())


def _to_sparse_vector(indices: Column, size: int) -> Column:
    """Build a sparse ML vector via JSON, since MLlib's encoders would need all category names."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        array_repeat(lit(1), F.size(indices)).alias("values"),
    )
    vector_json = to_json(struct(fields.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
