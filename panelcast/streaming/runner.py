"""Helpers for reading tables as streams and writing streams to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter

from panelcast.functions.values import column
from panelcast.sources import files
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.schemas import TableSchema
from panelcast.sources.tables import Inputs

# State without a watermark grows with the number of keys, so it is kept on disk, not on the heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Bounds the batch size
            regardless of the backlog.
        every: Processing-time trigger interval, such as ``"5 minutes"``. By default the job
            processes all available files and returns.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(inputs: Inputs, table: TableSchema, trigger: Pace) -> DataFrame:
    """Read a table as a stream, validating its schema and converting NaN to null."""
    spark = inputs.spark
    path = inputs.existing_path(table)
    is_file = files.is_file(spark, path)
    has_files = is_file or files.list_names(spark, path)
    reader = spark.readStream.schema(
        spark.read.parquet(path).schema if has_files else table.ddl
    )
    reader = reader.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    # The file source only accepts directories and globs, so match a single file with a glob.
    source = f"{inputs.data_dir}/{{{table.name}.parquet}}" if is_file else path
    return table.conform(reader.parquet(source))


def append_stream(df: DataFrame, path: str, trigger: Pace) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    spark = df.sparkSession
    _run_query(
        spark, df.writeStream.format("parquet").option("path", path), path, trigger
    )
    return spark.read.schema(df.schema).parquet(path)


def upsert_stream(df: DataFrame, table: KeyedTable, trigger: Pace) -> DataFrame:
    """Upsert each micro-batch's updated rows from a streaming aggregation and return the table."""
    for_each_batch(df, partial(upsert_changes, table), table.path, trigger)
    return table.read()


def upsert_changes(table: KeyedTable, changed: DataFrame, batch: int) -> None:
    """Upsert one micro-batch of a streaming aggregation.

    A replayed batch that is already in the table is written to the noop sink, because Spark
    only commits a batch's state once the batch has been fully consumed.
    """
    if not table.upsert(changed, batch):
        changed.write.format("noop").mode("append").save()


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None], path: str, trigger: Pace
) -> None:
    """Pass each micro-batch's new or updated rows to a handler that maintains the table at ``path``.

    On restart, an interrupted batch is replayed with the same batch id.
    """
    _run_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(handler),
        path,
        trigger,
    )


def for_each_deduplicated_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None], path: str, trigger: Pace
) -> None:
    """Like ``for_each_batch``, but deduplicate by id, no matter how late a duplicate arrives.

    A single aggregation keeps one state entry per id and combines hot keys before the shuffle.
    It emits every id in the batch. An id is new if its first and last batch timestamps are equal.
    Spark logs the batch timestamp, so a replay gives the same result.
    """
    value_columns = [name for name in df.columns if name != "id"]
    aggregated = (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy("id")
        .agg(
            *(first(column(name)).alias(name) for name in value_columns),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
    )

    def process_new_rows(batch_df: DataFrame, batch: int) -> None:
        # Materializing fully consumes the batch, which Spark requires to commit its state.
        with files.Scratch():
            handler(files.materialize(batch_df.where("_is_new").drop("_is_new")), batch)

    for_each_batch(aggregated, process_new_rows, path, trigger)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, trigger: Pace
) -> None:
    checkpoint = f"{path}_checkpoint"
    if files.exists(spark, path) and not files.exists(spark, checkpoint):
        # Batch ids would restart, so new batches would be mistaken for replays and skipped.
        raise FileExistsError(
            f"{path} exists without its checkpoint; choose another output folder"
        )
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    with _use_state_store_defaults(spark):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store options while a query starts."""
    unset_keys = [
        key for key in STATE_STORE_OPTIONS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_OPTIONS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
