"""Streaming jobs over the feed of late and corrected sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnull,
    lit,
)

from panelcast.functions.statistics import sum_or_zero
from panelcast.operators.enrichment import build_enrichment_pipeline
from panelcast.operators.panel import PANEL_KEY
from panelcast.operators.updates import latest_reports
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.batch_table import BatchTable
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.schemas import SALES_UPDATES
from panelcast.sources.tables import Inputs
from panelcast.streaming import runner
from panelcast.streaming.runner import AVAILABLE_NOW, Pace

ON_TIME_DAYS = 1


def stream_enrich_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich incoming reports with store attributes, calendar features, holiday flag and oil price.

    Appends to ``enriched_updates``. Redelivered reports are deduplicated by id.
    """
    inputs = Inputs(spark, data_dir)
    reports = runner.read_stream(inputs, SALES_UPDATES, trigger).drop("reported_at")
    pipeline = build_enrichment_pipeline(inputs, settings)
    path = f"{files.resolve_output_folder(spark, out_dir)}/enriched_updates"
    table = BatchTable(spark, path, pipeline.transform(reports).schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(pipeline.transform(batch_df), batch_id)

    runner.for_each_deduplicated_batch(reports, append_batch, path, trigger)
    return table.read()


def stream_latest_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest report for each series and day, regardless of arrival order.

    Maintains the keyed table ``latest_figures``.
    """
    latest = latest_reports(
        runner.read_stream(Inputs(spark, data_dir), SALES_UPDATES, trigger)
    )
    path = f"{files.resolve_output_folder(spark, out_dir)}/latest_figures"
    return runner.upsert_stream(
        latest, KeyedTable(spark, path, PANEL_KEY, latest.schema), trigger
    )


def stream_daily_family_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate daily sales per family, with corrections replacing previously reported values.

    Maintains the keyed table ``daily_family_totals`` and a second table of the underlying figures.
    Totals are fully recomputed for the dates a batch affects, so errors do not accumulate.
    """
    latest = latest_reports(
        runner.read_stream(Inputs(spark, data_dir), SALES_UPDATES, trigger)
    )
    latest = latest.select(*PANEL_KEY, "sales")
    path = f"{files.resolve_output_folder(spark, out_dir)}/daily_family_totals"
    figures = KeyedTable(
        spark, f"{path}_figures", PANEL_KEY, latest.schema, sorted_by=["date"]
    )
    totals = KeyedTable(
        spark, path, ["date", "family"], _compute_daily_totals(figures.read()).schema
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        runner.upsert_changes(figures, batch_df, batch_id)
        dates = figures.upserted(batch_id).agg(collect_set("date")).first()[0]
        totals.upsert(
            _compute_daily_totals(figures.read().where(col("date").isin(dates))),
            batch_id,
        )

    runner.for_each_batch(latest, upsert_totals, path, trigger)
    return totals.read()


def stream_report_delays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate report counts and delays (days since the sales date) per reporting day.

    The maximum delay determines how far back features must be refreshed. Maintains the keyed table
    ``report_delays``; reports are deduplicated by id.
    """
    reports = runner.read_stream(Inputs(spark, data_dir), SALES_UPDATES, trigger)
    report_day = col("reported_at").cast("date")
    delays = reports.select(
        "id",
        report_day.alias("report_day"),
        datediff(report_day, "date").alias("delay"),
    )
    path = f"{files.resolve_output_folder(spark, out_dir)}/report_delays"
    table = KeyedTable(
        spark,
        path,
        ["report_day"],
        _merge_delay_counts(_to_delay_counts(delays)).schema,
    )

    def upsert_delay_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = _merge_delay_counts(_to_delay_counts(batch_df))
        existing = table.read().join(counts, "report_day", "left_semi")
        table.upsert(_merge_delay_counts(counts.unionByName(existing)), batch_id)

    runner.for_each_deduplicated_batch(delays, upsert_delay_counts, path, trigger)
    return table.read().drop("total_delay_days")


def _to_delay_counts(delays: DataFrame) -> DataFrame:
    """Convert each report to a single-report partial aggregate, ready for merging."""
    return delays.withColumns(
        {
            "reports": lit(1),
            "late_reports": (col("delay") > ON_TIME_DAYS).cast("int"),
            "max_delay_days": col("delay"),
            "total_delay_days": col("delay"),
        }
    )


def _merge_delay_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("report_day").agg(
        F.sum("reports").alias("reports"),
        F.sum("late_reports").alias("late_reports"),
        (F.sum("total_delay_days") / F.sum("reports")).alias("mean_delay_days"),
        F.max("max_delay_days").alias("max_delay_days"),
        F.sum("total_delay_days").alias("total_delay_days"),
    )


def _compute_daily_totals(figures: DataFrame) -> DataFrame:
    return figures.groupBy("date", "family").agg(
        count("*").alias("stores_reporting"),
        count_if(isnull("sales")).alias("stores_missing"),
        sum_or_zero("sales").alias("total_sales"),
    )
