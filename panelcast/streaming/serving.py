"""Streaming jobs that maintain the latest features per series and score forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, max_by, struct

from panelcast.errors import InputError
from panelcast.models.forecast import Forecaster
from panelcast.models.regression import SalesModel
from panelcast.operators.panel import PANEL_KEY, SERIES_KEY, to_panel
from panelcast.operators.snapshots import last_rows, snapshot
from panelcast.operators.windows import TimeFeatures
from panelcast.plans.training import choose_model
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.schemas import FORECAST_REQUESTS, SALES_HISTORY
from panelcast.sources.tables import Inputs
from panelcast.streaming import runner
from panelcast.streaming.runner import AVAILABLE_NOW, Pace


def stream_series_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each series' latest lags and rolling means from the sales stream.

    Maintains the keyed table ``series_snapshot``, which stores the features and the recent rows
    they depend on; older rows cannot affect the result, even if they arrive late. Each batch is
    aggregated to a panel first, so a skewed series does not end up in a single task.
    """
    features = TimeFeatures.of(settings)
    reports = runner.read_stream(Inputs(spark, data_dir), SALES_HISTORY, trigger)
    reports = reports.select(*PANEL_KEY, "id", "sales")
    path = f"{files.resolve_output_folder(spark, out_dir)}/series_snapshot"
    table = KeyedTable(
        spark, path, SERIES_KEY, _build_series_snapshot(reports, features).schema
    )

    def upsert_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.read().join(
            batch_df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
        )
        history = existing.select(*SERIES_KEY, inline("newest_rows"))
        table.upsert(
            _build_series_snapshot(history.unionByName(batch_df), features), batch_id
        )

    runner.for_each_batch(reports, upsert_snapshot, path, trigger)
    return table.read().drop("newest_rows")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    trigger: Pace = AVAILABLE_NOW,
    model: str | None = None,
) -> DataFrame:
    """Score incoming forecast requests using features as of the last history day.

    Appends to ``answers``; a request that cannot be scored is written with the reason. ``model``
    is resolved as in ``forecast_horizon``. The first run pins the model path and feature snapshot
    in ``answers_basis``. Later runs reuse them, so all predictions come from the same model.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    inputs = Inputs(spark, data_dir)
    forecaster = _load_pinned_forecaster(inputs, settings, folder, model)
    predictions = forecaster.answer(
        runner.read_stream(inputs, FORECAST_REQUESTS, trigger)
    )
    return runner.append_stream(predictions, f"{folder}/answers", trigger)


def _load_pinned_forecaster(
    inputs: Inputs, settings: Settings, folder: str, model: str | None
) -> Forecaster:
    spark = inputs.spark
    pinned_dir = f"{folder}/answers_basis"
    if not files.exists(spark, pinned_dir):
        model_path = choose_model(inputs, settings, folder, model)
        with files.Scratch(), files.publishing(spark, pinned_dir) as staging_dir:
            files.write_json(spark, f"{staging_dir}/model.json", {"path": model_path})
            snapshot_df = snapshot(
                inputs.history, settings.last_history_day, TimeFeatures.of(settings)
            )
            snapshot_df.write.parquet(f"{staging_dir}/frozen_features")
    model_path = files.read_json(spark, f"{pinned_dir}/model.json")["path"]
    if (
        model is not None
        and choose_model(inputs, settings, folder, model) != model_path
    ):
        raise InputError(
            f"the answers in {folder} come from {model_path}; choose another output folder"
        )
    snapshot_df = spark.read.parquet(f"{pinned_dir}/frozen_features")
    return Forecaster.prepare(
        SalesModel.load(spark, model_path), inputs, settings, snapshot_df
    )


def _build_series_snapshot(reports: DataFrame, features: TimeFeatures) -> DataFrame:
    """Return each series' latest panel row, with its features and the rows they depend on."""
    features_df = features.add(last_rows(to_panel(reports), features.reach + 1))
    return (
        features_df.groupBy(*SERIES_KEY)
        .agg(
            max_by(struct("date", "sales", *features.names), "date").alias("last"),
            collect_list(struct("date", "id", "sales")).alias("newest_rows"),
        )
        .select(*SERIES_KEY, "last.*", "newest_rows")
    )
