"""The enrichment pipeline that adds model features to dated sales rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from panelcast.functions.dates import calendar_parts
from panelcast.operators.columns import drop_columns
from panelcast.operators.disasters import DisasterEffect
from panelcast.operators.encoding import Vocabulary
from panelcast.operators.holidays import add_holiday_flag
from panelcast.operators.oil import add_oil_price
from panelcast.operators.panel import SERIES_KEY
from panelcast.operators.stores import add_store_attributes
from panelcast.settings import Settings
from panelcast.sources import files
from panelcast.sources.tables import Inputs

STORE_CATEGORICAL_COLUMNS = ("city", "state", "type")


class FunctionTransformer(Transformer):
    """Wraps a DataFrame transformation and its extra arguments as an ML pipeline stage."""

    def __init__(self, func: Callable[..., DataFrame], *args: Any) -> None:
        super().__init__()
        self.function, self.arguments = func, args

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.function(dataset, *self.arguments)


def add_calendar_parts(rows: DataFrame, time: str = "date") -> DataFrame:
    """Add year, month, day, day_of_week and is_weekend."""
    return rows.withColumns(calendar_parts(time))


def fit_vocabulary(history: DataFrame, stores: DataFrame) -> Vocabulary:
    """Fit a vocabulary on the families, cities, states and types in the sales of known stores."""
    return Vocabulary.fit(
        add_store_attributes(history.select(*SERIES_KEY).distinct(), stores)
    )


def load_or_fit_vocabulary(inputs: Inputs, base_dir: str) -> Vocabulary:
    """Load ``vocabulary`` from ``base_dir``. If missing, fit it on the history and save it."""
    path = f"{base_dir}/vocabulary"
    if not files.exists(inputs.spark, path):
        with files.Scratch():
            fit_vocabulary(inputs.history, inputs.stores).save(path)
    return Vocabulary.load(inputs.spark, path)


def build_enrichment_pipeline(
    inputs: Inputs, settings: Settings, vocabulary: Vocabulary | None = None
) -> PipelineModel:
    """Build a pipeline that adds store attributes, calendar parts, holiday flag and oil price.

    The pipeline accepts any batch or streaming DataFrame with a date, store and family, and passes
    other columns through. It drops rows for unknown stores and otherwise preserves the row count.
    Given a vocabulary, it also one-hot encodes the categorical columns and drops city, state and
    type. The family column is retained because it is part of the series key.
    """
    # Materialize the encoded store dimension because Spark greatly overestimates join output size.
    stores = (
        files.materialize(vocabulary.look_up(inputs.stores))
        if vocabulary
        else inputs.stores
    )
    stages = [
        FunctionTransformer(add_store_attributes, stores),
        FunctionTransformer(add_calendar_parts),
        FunctionTransformer(add_holiday_flag, inputs.holidays),
        FunctionTransformer(
            add_oil_price, inputs.oil_quotes, settings.first_day, settings.horizon_end
        ),
    ]
    if settings.disaster_feature:
        stages.append(FunctionTransformer(DisasterEffect().add, inputs.holidays))
    if vocabulary is not None:
        stages += [
            FunctionTransformer(vocabulary.add_vector),
            FunctionTransformer(drop_columns, *STORE_CATEGORICAL_COLUMNS),
        ]
    return PipelineModel(stages)
