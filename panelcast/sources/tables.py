"""Readers for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.errors import InputError
from panelcast.sources import files, schemas
from panelcast.sources.schemas import TableSchema


@dataclass(frozen=True)
class Inputs:
    """Input tables stored as ``<data_dir>/<name>.parquet``, each a file or a folder of files.

    Each table is loaded and validated against its schema on first access, so a job needs only the
    tables that it reads. Columns listed in ``waived`` are optional.
    """

    spark: SparkSession
    data_dir: str
    waived: tuple[str, ...] = ()

    def path(self, table: TableSchema) -> str:
        """Return the table's path."""
        return f"{self.data_dir}/{table.name}.parquet"

    def existing_path(self, table: TableSchema) -> str:
        """Return the table's path, raising ``InputError`` if it does not exist."""
        path = self.path(table)
        if not files.exists(self.spark, path):
            raise InputError(f"{table.name}: {path} does not exist")
        return path

    def read(self, table: TableSchema) -> DataFrame:
        """Read the table, validate its schema and replace NaN with null."""
        df = self.spark.read.parquet(self.existing_path(table))
        return table.without(self.waived).conform(df)

    @cached_property
    def history(self) -> DataFrame:
        """Reported sales; a higher id supersedes a lower one for the same series and date."""
        return self.read(schemas.SALES_HISTORY)

    @cached_property
    def requests(self) -> DataFrame:
        """The series and dates to forecast."""
        return self.read(schemas.FORECAST_REQUESTS)

    @cached_property
    def updates(self) -> DataFrame:
        """Late-arriving and corrected reports not yet merged into the history."""
        return self.read(schemas.SALES_UPDATES)

    @cached_property
    def stores(self) -> DataFrame:
        """The store dimension table, one row per store."""
        return self.read(schemas.STORES)

    @cached_property
    def holidays(self) -> DataFrame:
        """The calendar of national, regional and local holidays and events."""
        return self.read(schemas.HOLIDAY_EVENTS)

    @cached_property
    def oil_quotes(self) -> DataFrame:
        """Oil prices, at most one per day."""
        return self.read(schemas.OIL_QUOTES)

    @cached_property
    def upload_lines(self) -> DataFrame:
        """Raw lines of the CSV files uploaded by stores."""
        return self.read(schemas.UPLOAD_LINES)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
