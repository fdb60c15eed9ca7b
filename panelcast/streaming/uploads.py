"""Streaming ingestion of CSV lines uploaded by stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from panelcast.operators.uploads import STATUSES, LoadedUploads, parse_lines
from panelcast.sources import files
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.schemas import UPLOAD_LINES
from panelcast.sources.tables import Inputs
from panelcast.streaming import runner
from panelcast.streaming.runner import AVAILABLE_NOW, Pace


def stream_load_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load CSV uploads as they arrive and maintain a cumulative load report per file.

    Under ``streamed_uploads``, appends to ``uploaded_sales`` and ``upload_quarantine`` and
    maintains the keyed table ``load_report``, which counts each file's lines by status even if
    they span multiple micro-batches.
    """
    folder = f"{files.resolve_output_folder(spark, out_dir)}/streamed_uploads"
    parsed = parse_lines(
        runner.read_stream(Inputs(spark, data_dir), UPLOAD_LINES, trigger)
    )
    upload_tables = LoadedUploads.at(spark, folder)
    report = KeyedTable(
        spark,
        f"{folder}/load_report",
        ["file_name"],
        _count_lines_by_file(parsed).schema,
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with files.cached(batch_df):
            upload_tables.append(batch_df, batch_id)
            counts = _count_lines_by_file(batch_df)
            existing = report.read().join(counts, "file_name", "left_semi")
            report.upsert(_merge_file_counts(counts.unionByName(existing)), batch_id)

    runner.for_each_batch(parsed, load_batch, report.path, trigger)
    return report.read()


def _count_lines_by_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *(count_if(col("status") == status).alias(status) for status in STATUSES),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _merge_file_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in ("total_lines", *STATUSES)),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
