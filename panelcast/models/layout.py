"""Feature vector layout: column selection, ordering and missing value imputation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, concat_ws, lit
from pyspark.sql.types import BooleanType, NumericType

from panelcast.errors import FeatureMismatchError
from panelcast.functions.values import column, finite_or_null
from panelcast.sources import files

NON_FEATURE_COLUMNS = ("id", "store_nbr", "sales", "label")
MISSING_SENTINEL = -1.0


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric and boolean column names, excluding identifier and target columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in NON_FEATURE_COLUMNS
    ]


@dataclass(frozen=True)
class FeatureLayout:
    """The layout of a model's feature vector: numeric features followed by one-hot indicators.

    MLlib does not support missing values, and rows containing them must not be dropped. A missing
    lag or mean is imputed with the most stable one available, since they all estimate the series
    level. Remaining nulls become ``MISSING_SENTINEL``, which is below the usual feature range so
    that a tree split can isolate it.

    Attributes:
        plain: Numeric and boolean columns used as features without encoding.
        levels: The subset of ``plain`` used as fallbacks for one another, in priority order.
        vocabulary: The values of each categorical column; all but the first have an indicator.
    """

    plain: list[str]
    levels: list[str]
    vocabulary: dict[str, list[str]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureLayout:
        """Load a layout written by ``save`` and validate its vocabulary against its feature list."""
        metadata = files.read_json(spark, f"{path}/features.json")
        vocabulary = files.read_json(spark, f"{path}/vocabulary.json")
        layout = cls(metadata["plain"], metadata["levels"], vocabulary)
        if layout.names != metadata["names"]:
            raise FeatureMismatchError(
                f"the vocabulary in {path} does not fit its feature list"
            )
        return layout

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``vocabulary.json`` and ``features.json``, which lists the features in order."""
        files.write_json(spark, f"{path}/vocabulary.json", self.vocabulary)
        metadata = {"names": self.names, "plain": self.plain, "levels": self.levels}
        files.write_json(spark, f"{path}/features.json", metadata)

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [*self.plain, *self.indicators]

    @property
    def indicators(self) -> list[str]:
        """The names of the one-hot indicator features."""
        return [
            f"{name}_{v}"
            for name, values in self.vocabulary.items()
            for v in values[1:]
        ]

    @property
    def input_columns(self) -> list[str]:
        """The columns required to build the feature vector."""
        return [*self.plain, *self.vocabulary]

    def add_vector(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a sparse ML vector. Per-row cost is independent of vocabulary size."""
        imputed_cols = self._entries
        # A null category yields the bare column name, which matches no indicator.
        tokens = array(*(concat_ws("_", lit(name), name) for name in self.vocabulary))
        prepared_df = df.withColumns(imputed_cols | {"_labels": tokens})
        return self._assembly.transform(prepared_df).drop(
            *imputed_cols, "_labels", "_one_hot"
        )

    def entries(self) -> list[Column]:
        """Return the vector's inputs as flat columns: imputed numeric features, then categoricals."""
        numeric_cols = [expr.alias(name) for name, expr in self._entries.items()]
        return [
            *numeric_cols,
            *(column(name).cast("string") for name in self.vocabulary),
        ]

    def check(self, df: DataFrame) -> None:
        """Raise unless ``df`` has exactly the model's feature columns, in the same order."""
        columns = df.columns
        actual_features = get_numeric_features(df) + [
            name for name in self.vocabulary if name in columns
        ]
        if actual_features != self.input_columns:
            raise FeatureMismatchError(
                f"the model was fitted on {self.input_columns}, but the rows have {actual_features}"
            )

    @cached_property
    def _entries(self) -> dict[str, Column]:
        exprs = {
            name: finite_or_null(column(name).cast("double")) for name in self.plain
        }
        fallbacks = [exprs[name] for name in self.levels]
        return {
            f"_entry_{index}": coalesce(
                expr, *fallbacks * (name in self.levels), lit(MISSING_SENTINEL)
            )
            for index, (name, expr) in enumerate(exprs.items())
        }

    @cached_property
    def _assembly(self) -> PipelineModel:
        assembler = VectorAssembler(inputCols=list(self._entries), outputCol="features")
        if not self.indicators:
            return PipelineModel([assembler])
        encoder = CountVectorizerModel.from_vocabulary(
            self.indicators, "_labels", "_one_hot"
        )
        return PipelineModel(
            [encoder, assembler.setInputCols([*self._entries, "_one_hot"])]
        )
