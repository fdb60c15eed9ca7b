"""Ingestion jobs that load uploads and validate the input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from panelcast.functions.statistics import sum_or_zero
from panelcast.operators import rules, uploads
from panelcast.operators.columns import add_constants, union_by_name
from panelcast.operators.sizing import repartition_if_small
from panelcast.session import run_concurrently
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources import files
from panelcast.sources.tables import Inputs


def load_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV lines into a typed table and quarantine the invalid ones.

    Writes ``uploaded_sales`` and ``upload_quarantine``. Lines already in either table are skipped,
    so the load is idempotent and can be rerun after an interruption. Returns every loaded line
    with its status.
    """
    loaded = uploads.LoadedUploads.at(
        spark, files.resolve_output_folder(spark, out_dir)
    )
    lines = repartition_if_small(
        Inputs(spark, data_dir).upload_lines.where(uploads.is_data_line())
    )
    new_lines = lines.join(loaded.lines(), "line_id", "left_anti")
    with files.cached(uploads.parse_lines(new_lines)) as parsed:
        loaded.append(parsed)
    return loaded.lines()


def infer_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types to detect schema drift between files."""
    return uploads.infer_types(
        repartition_if_small(Inputs(spark, data_dir).upload_lines)
    )


def validate_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count rows in the five input tables that violate the feature jobs' data quality rules.

    Raises ``InputError`` if a column is missing or has the wrong type. Invalid rows are written to
    ``input_quarantine`` with their table name and the violated rule.
    """
    inputs = Inputs(spark, data_dir)
    stores = inputs.stores
    history_range = (settings.first_day, settings.last_history_day)
    horizon_range = (settings.horizon_start, settings.horizon_end)
    checks = {
        "sales_history": partial(
            rules.check_history, inputs.history, stores, *history_range
        ),
        "forecast_requests": partial(
            rules.check_series_rows, inputs.requests, stores, *horizon_range
        ),
        "stores": partial(rules.check_stores, stores),
        "holiday_events": partial(rules.check_holidays, inputs.holidays, stores),
        "oil_quotes": partial(rules.check_oil_quotes, inputs.oil_quotes),
    }
    results = dict(zip(checks, run_concurrently(spark, checks.values()), strict=True))

    violations = union_by_name(
        add_constants(result.offences, table_name=name)
        for name, result in results.items()
    )
    quarantine = files.write_table(
        violations.select("table_name", "rule", "row", "copies"),
        f"{files.resolve_output_folder(spark, out_dir)}/input_quarantine",
    )
    row_counts = union_by_name(
        result.rows.agg(count("*").alias("total_rows")).select(
            lit(name).alias("table_name"), explode(lit(result.rules)).alias("rule"), "*"
        )
        for name, result in results.items()
    )
    return (
        row_counts.unionByName(quarantine, allowMissingColumns=True)
        .groupBy("table_name", "rule")
        .agg(
            sum_or_zero("copies").alias("bad_rows"),
            F.max("total_rows").alias("total_rows"),
        )
    )
