"""Jobs that build cross-validation folds and evaluate baseline forecasts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, least, when

from panelcast.functions.statistics import mean_squared_error, root_mean_squared_error
from panelcast.models import baselines
from panelcast.models.folds import assign_test_folds, date_folds, row_folds
from panelcast.models.training_data import build_labelled_panel
from panelcast.operators.columns import filter_after_date
from panelcast.operators.panel import PANEL_KEY, SERIES_KEY, get_panel_keys, to_panel
from panelcast.operators.stores import filter_known_stores
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources.files import materialize
from panelcast.sources.tables import Inputs, create_small_dataframe

TIE_TOLERANCE = 1e-9


def folds_by_row(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign training rows to time-ordered, expanding-window folds with equal-sized test sets."""
    return assign_test_folds(
        _get_training_keys(Inputs(spark, data_dir), settings), settings.folds
    )


def folds_by_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split expanding-window folds by date, so a fold's train and test sets never share a day."""
    folds = date_folds(
        _get_training_keys(Inputs(spark, data_dir), settings), settings.folds
    )
    return create_small_dataframe(
        spark,
        [
            (f.number, *f.train_days, *f.test_days, f.train_rows, f.test_rows)
            for f in folds
        ],
        "fold int, train_start date, train_end date, test_start date, test_end date, "
        "train_rows bigint, test_rows bigint",
    )


def baseline_cv_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the global mean, series mean and last value baselines on the model's folds."""
    inputs = Inputs(spark, data_dir)
    labelled = build_labelled_panel(inputs.history, replace(settings, lags=(1,)))
    projected = labelled.select(*PANEL_KEY, "label", "lagged_sales_1")
    df = materialize(filter_known_stores(projected, inputs.stores))
    return baselines.score_baselines(
        df, row_folds(df, settings.folds), "lagged_sales_1"
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the flat baseline forecasts on the full history and report errors by horizon day."""
    backtest = _backtest_baselines(Inputs(spark, data_dir), settings)
    errors = baselines.errors_by_method(
        backtest, list(baselines.simple_forecasts(settings))
    )
    return errors.groupBy("method", "horizon_day").agg(
        count("*").alias("pairs"),
        root_mean_squared_error(col("error")).alias("rmse"),
        avg(F.abs("error")).alias("mae"),
        avg("error").alias("bias"),
    )


def best_baseline_per_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the lowest-MSE baseline per series, using only rows that every baseline forecasts.

    Ties within floating-point tolerance go to the method with the shortest window.
    """
    methods = list(baselines.simple_forecasts(settings))
    mse_exprs = {f"mse_{method}": mean_squared_error(col(method)) for method in methods}
    scores = (
        _backtest_baselines(Inputs(spark, data_dir), settings)
        .dropna(subset=methods)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("pairs"),
            *(mse.alias(name) for name, mse in mse_exprs.items()),
        )
    )
    tie_threshold = least(*mse_exprs) * (1 + TIE_TOLERANCE)
    candidates = [
        when(col(f"mse_{method}") <= tie_threshold, method) for method in methods
    ]
    return scores.withColumn("best_method", coalesce(*candidates))


def _get_training_keys(inputs: Inputs, settings: Settings) -> DataFrame:
    keys = get_panel_keys(filter_after_date(inputs.history, settings.warmup_end))
    return filter_known_stores(keys, inputs.stores)


def _backtest_baselines(inputs: Inputs, settings: Settings) -> DataFrame:
    return baselines.replay_simple_forecasts(to_panel(inputs.history), settings)
