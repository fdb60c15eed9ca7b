"""An append-only Parquet table written in atomic, numbered batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources import files
from panelcast.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by ``batch``, which any Parquet reader can open.

    Batch writes are atomic and idempotent, so replaying a batch adds no rows.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self) -> list[int]:
        """Return the sorted ids of the committed batches."""
        names = files.list_names(self.spark, self.path)
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as batch ``batch_id`` (default: the next id), unless that batch exists."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        partition_path = f"{self.path}/batch={batch_id}"
        if not files.exists(self.spark, partition_path):
            files.write_table(df.select(self.schema.names), partition_path)

    def read(self) -> DataFrame:
        """Read all batches committed so far."""
        if not self.batches():
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
