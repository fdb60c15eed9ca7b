"""Parse the raw lines of uploaded sales files, loading valid rows and quarantining invalid ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, when
from pyspark.sql.types import StructType

from panelcast.functions import parsing
from panelcast.operators.columns import explode_records
from panelcast.sources.batch_table import BatchTable
from panelcast.sources.schemas import SALES_HISTORY

FIELDS = SALES_HISTORY.columns
SKIPPED, OK = "skipped", "ok"
REJECTED_STATUSES = ("bad_shape", "bad_value", "missing_key")
STATUSES = (SKIPPED, OK, *REJECTED_STATUSES)


def is_data_line() -> Column:
    """Return whether a line is neither a file header nor empty."""
    return (col("line_no") != 1) & (col("line_text") != "")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``well_shaped`` and one string column per field, null if empty or on a malformed line."""
    split = lines.withColumn(
        "_fields", parsing.split_csv_line(col("line_text"), len(FIELDS))
    )
    field_cols = {
        name: parsing.unquote(col("_fields")[i]) for i, name in enumerate(FIELDS)
    }
    well_formed_flag = {"well_shaped": col("_fields").isNotNull()}
    return split.withColumns(well_formed_flag | field_cols).drop("_fields")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and its typed fields, which are null unless the status is ``ok``.

    The first matching status applies: ``skipped`` (header or empty line), ``bad_shape``
    (wrong field count or unclosed quote), ``bad_value`` (a field cannot be parsed as its type),
    then ``missing_key`` (null id or date).
    """
    typed = split_lines(lines).withColumns(
        {
            f"_{name}": parsing.parse_as(col(name), data_type)
            for name, data_type in FIELDS.items()
        }
    )
    parse_failures = [
        col(name).isNotNull() & col(f"_{name}").isNull() for name in FIELDS
    ]
    status = (
        when(~is_data_line(), SKIPPED)
        .when(~col("well_shaped"), "bad_shape")
        .when(greatest(*parse_failures), "bad_value")
        .when(col("id").isNull() | col("date").isNull(), "missing_key")
        .otherwise(OK)
    )
    field_cols = [
        when(col("status") == OK, col(f"_{name}")).alias(name) for name in FIELDS
    ]
    return typed.withColumn("status", status).select(
        *lines.columns, "status", *field_cols
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each field's type per file, as a reader without a schema would.

    As in pandas, integer columns with missing values become ``float``, and dates become ``text``.
    """
    count_exprs = {}
    for name in FIELDS:
        count_exprs[f"{name}_present"] = count(name)
        count_exprs[f"{name}_integers"] = count(parsing.parse_integer(col(name)))
        count_exprs[f"{name}_decimals"] = count(parsing.parse_decimal(col(name)))
    file_stats = (
        split_lines(lines.where(is_data_line()))
        .groupBy("file_name")
        .agg(
            count_if("well_shaped").alias("lines"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )

    def profile_field(name: str) -> dict[str, Column | str]:
        present_count = col(f"{name}_present")
        inferred_type = (
            when(col(f"{name}_integers") == col("lines"), "integer")
            .when(col(f"{name}_decimals") == present_count, "float")
            .otherwise("text")
        )
        return {
            "column_name": name,
            "inferred_type": inferred_type,
            "present": present_count,
            "missing": col("lines") - present_count,
        }

    non_empty_files = file_stats.where(col("lines") > 0)
    return non_empty_files.select(
        "file_name", explode_records(map(profile_field, FIELDS))
    )


@dataclass(frozen=True)
class LoadedUploads:
    """The typed table of accepted rows and the quarantine table of rejected lines."""

    sales: BatchTable
    quarantine: BatchTable

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> LoadedUploads:
        """Return the ``uploaded_sales`` and ``upload_quarantine`` tables under ``base_dir``."""
        lineage_ddl = "line_id bigint, file_name string, line_no int"
        sales_schema = StructType.fromDDL(f"{lineage_ddl}, {SALES_HISTORY.ddl}")
        quarantine_schema = StructType.fromDDL(
            f"{lineage_ddl}, line_text string, status string"
        )
        return cls(
            BatchTable(spark, f"{base_dir}/uploaded_sales", sales_schema),
            BatchTable(spark, f"{base_dir}/upload_quarantine", quarantine_schema),
        )

    def append(self, parsed: DataFrame, batch_id: int | None = None) -> None:
        """Append lines to sales or quarantine. ``parsed`` is read twice and should be cached."""
        self.sales.append(parsed.where(col("status") == OK), batch_id)
        self.quarantine.append(
            parsed.where(col("status").isin(*REJECTED_STATUSES)), batch_id
        )

    def lines(self) -> DataFrame:
        """Return every line from both tables with its status and, if accepted, its typed fields."""
        accepted = self.sales.read().withColumn("status", lit(OK))
        all_lines = accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select("line_id", "file_name", "status", *FIELDS)
