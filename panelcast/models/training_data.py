"""Build, save and load labelled training data."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.errors import InputError
from panelcast.functions.values import cap, column
from panelcast.models.layout import FeatureLayout, get_numeric_features
from panelcast.operators.columns import filter_after_date, drop_columns, move_to_end
from panelcast.operators.encoding import Vocabulary
from panelcast.operators.enrichment import build_enrichment_pipeline, fit_vocabulary
from panelcast.operators.panel import PANEL_KEY, to_panel
from panelcast.operators.sizing import fits_broadcast
from panelcast.operators.stores import filter_known_stores
from panelcast.operators.windows import TimeFeatures
from panelcast.session import Result
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.tables import Inputs, create_small_dataframe

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000


def build_labelled_panel(
    history_df: DataFrame, settings: Settings, include_current: bool = True
) -> DataFrame:
    """Build the panel with time features, replacing ``sales`` with a capped ``label``.

    Features use uncapped sales. Warm-up weeks are dropped after the window features are computed.
    """
    return _add_label(
        TimeFeatures.of(settings, include_current).add(to_panel(history_df)), settings
    )


def _add_label(features_df: DataFrame, settings: Settings) -> DataFrame:
    labelled_df = features_df.withColumn("label", cap("sales", settings.cap))
    return drop_columns(
        filter_after_date(labelled_df, settings.warmup_end), "id", "sales"
    )


def build_training_rows(
    inputs: Inputs, settings: Settings, include_current: bool = True
) -> DataFrame:
    """Build and enrich the labelled panel. Window functions run first to keep shuffled rows narrow.

    Unknown stores are filtered out up front when that requires no extra shuffle.
    """
    panel_df = build_labelled_panel(
        _prefilter_history(inputs), settings, include_current
    )
    return _enrich_panel(panel_df, inputs, settings)


def _prefilter_history(inputs: Inputs) -> DataFrame:
    if fits_broadcast(inputs.stores):
        return filter_known_stores(inputs.history, inputs.stores)
    return inputs.history


def _enrich_panel(panel_df: DataFrame, inputs: Inputs, settings: Settings) -> DataFrame:
    enriched_df = build_enrichment_pipeline(inputs, settings).transform(panel_df)
    return move_to_end(enriched_df, [*TimeFeatures.of(settings).names, "label"])


@dataclass(frozen=True)
class TrainingData:
    """Enriched and labelled panel rows, with the vocabulary of their categorical columns.

    ``saved_rows`` is the materialized table that they were loaded from, if any.
    """

    rows: DataFrame
    vocabulary: Vocabulary
    settings: Settings
    saved_rows: DataFrame | None = None

    @classmethod
    def build(
        cls,
        inputs: Inputs,
        settings: Settings,
        include_current: bool = True,
        vocabulary: Vocabulary | None = None,
    ) -> TrainingData:
        """Build training data from the inputs, fitting a vocabulary unless one is given."""
        vocabulary = vocabulary or fit_vocabulary(inputs.history, inputs.stores)
        return cls(
            build_training_rows(inputs, settings, include_current), vocabulary, settings
        )

    @classmethod
    def with_and_without_leak(
        cls, inputs: Inputs, settings: Settings
    ) -> list[TrainingData]:
        """Build training data with and without the current row in the rolling means.

        The variants are otherwise identical, so they are materialized in one pass as one table.
        """
        leaky = TimeFeatures.of(settings)
        leak_free = TimeFeatures.of(settings, False)
        aliases = {name: f"_earlier_{name}" for name in leak_free.mean_names}
        leak_free_means = {
            aliases[name]: mean
            for name, mean in leak_free.columns().items()
            if name in aliases
        }
        features_df = to_panel(_prefilter_history(inputs)).withColumns(
            leaky.columns() | leak_free_means
        )
        materialized_df = files.materialize(
            _enrich_panel(_add_label(features_df, settings), inputs, settings)
        )
        leak_free_df = materialized_df.withColumns(
            {name: col(alias) for name, alias in aliases.items()}
        )
        variants = [df.drop(*leak_free_means) for df in (materialized_df, leak_free_df)]
        fitted_vocabulary = fit_vocabulary(inputs.history, inputs.stores)
        vocabulary = replace(
            fitted_vocabulary, values=files.materialize(fitted_vocabulary.values)
        )
        return [cls(df, vocabulary, settings, df) for df in variants]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> TrainingData:
        """Load training data written by ``save``. ``settings`` must match those it was built with."""
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        df = spark.read.parquet(f"{path}/rows")
        return cls(df, vocabulary, settings, df)

    def save(self, path: str) -> None:
        """Publish the Parquet tables ``rows``, ``vocabulary`` and ``features`` as one directory."""
        with files.publishing(self.rows.sparkSession, path) as staging_path:
            self.rows.write.parquet(f"{staging_path}/rows")
            self.vocabulary.save(f"{staging_path}/vocabulary")
            self.features().write.parquet(f"{staging_path}/features")

    def features(self) -> DataFrame:
        """Return each ``feature`` with its ``position`` in the feature vector."""
        spark = self.rows.sparkSession
        numeric_features = get_numeric_features(self.rows)
        numeric_df = create_small_dataframe(
            spark, enumerate(numeric_features), "position int, feature string"
        )
        position = col("feature_no") + len(numeric_features)
        return numeric_df.union(
            self.vocabulary.indicators.select(position, "indicator")
        )

    @cached_property
    def layout(self) -> FeatureLayout:
        """The feature layout for this data. Numeric passthrough columns are treated as features."""
        fallback_order = TimeFeatures.of(self.settings).names[::-1]
        return FeatureLayout(
            get_numeric_features(self.rows), fallback_order, self.vocabulary.collect()
        )

    def matrix(self) -> TrainingMatrix:
        """Materialize the rows once for reuse by every fit on the full data or a subset.

        Rows are stored in columnar form without a shuffle. Only their keys are repartitioned and
        sorted, which makes the sample used for split candidates deterministic. The same rows and
        settings therefore produce the same model, regardless of storage layout or cluster.
        """
        column_names = dict.fromkeys([*PANEL_KEY, *self.layout.input_columns, "label"])
        table_df = self.rows.select(*map(column, column_names))
        if self.rows is not self.saved_rows:
            table_df = files.materialize(table_df)
        row_count = table_df.count()
        if row_count == 0:
            raise InputError("there are no rows to train on")
        target_partitions = min(self.settings.fit_tasks, row_count // MIN_ROWS_PER_TASK)
        num_partitions = max(
            math.ceil(row_count / MAX_ROWS_PER_TASK), target_partitions
        )
        ordered_keys_df = files.checkpoint(
            _repartition_by_key(table_df.select(*PANEL_KEY), num_partitions)
        )
        return TrainingMatrix(
            self.layout.add_vector(table_df),
            self.layout,
            num_partitions,
            table_df,
            ordered_keys_df,
        )


@dataclass(frozen=True)
class TrainingMatrix:
    """Training ``rows`` with their key, ``features`` and ``label`` columns.

    Attributes:
        tasks: The number of partitions used for fitting.
        table: The materialized columns from which feature vectors are built on each read.
            If ``None``, ``rows`` itself must be materialized in a deterministic order.
        order: The keys of ``table``, materialized in a deterministic order.
    """

    rows: DataFrame
    layout: FeatureLayout
    tasks: int
    table: DataFrame | None = None
    order: DataFrame | None = None
    _derived: dict = field(default_factory=dict, init=False, compare=False, repr=False)
    _deriving: Lock = field(default_factory=Lock, init=False, compare=False, repr=False)

    def derive(self, func: Callable[..., Result], *args: Hashable) -> Result:
        """Return ``func(self, *args)``, memoized so it runs only once even across concurrent fits."""
        with self._deriving:
            if (func, args) not in self._derived:
                self._derived[func, args] = func(self, *args)
            return self._derived[func, args]

    def where(self, condition: Column) -> TrainingMatrix:
        """Filter on key columns, e.g. to select a fold, without shuffling or rematerializing."""
        if self.table is None:
            return replace(self, rows=self.rows.where(condition))
        table_df = self.table.where(condition)
        ordered_keys_df = self.order.where(condition)
        return replace(
            self,
            rows=self.layout.add_vector(table_df),
            table=table_df,
            order=ordered_keys_df,
        )

    def ordered_rows(self) -> DataFrame:
        """Return the rows in deterministic order, for regressors that sample by row position."""
        if self.table is None:
            return self.rows
        return self.layout.add_vector(_repartition_by_key(self.table, self.tasks))


def _repartition_by_key(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition and sort by the full panel key, which avoids partition skew in any fold."""
    return df.repartition(num_partitions, *PANEL_KEY).sortWithinPartitions(*PANEL_KEY)
