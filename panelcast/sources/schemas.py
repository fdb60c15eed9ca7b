"""Required columns for each input table. Extra columns are allowed and passed through."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from panelcast.errors import InputError
from panelcast.functions.values import column, nan_to_null
from panelcast.operators.columns import rename_by_position, require_columns


@dataclass(frozen=True)
class TableSchema:
    """An input table's name and its columns with their SQL types.

    Attributes:
        filled: Non-nullable columns.
        by_position: Whether columns are matched by position instead of by name.
    """

    name: str
    columns: Mapping[str, str]
    filled: tuple[str, ...] = ()
    by_position: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def without(self, excluded: Collection[str]) -> TableSchema:
        """Return a copy that does not require the given columns. If present, they pass through."""
        return replace(
            self, columns={k: v for k, v in self.columns.items() if k not in excluded}
        )

    def renamed(self, renames: Mapping[str, str]) -> TableSchema:
        """Return a copy with the given columns renamed."""
        columns = {
            renames.get(name, name): data_type
            for name, data_type in self.columns.items()
        }
        return replace(
            self, columns=columns, filled=tuple(renames.get(n, n) for n in self.filled)
        )

    def name_columns(self, df: DataFrame) -> DataFrame:
        """Rename columns by position if configured, and check that all required columns exist."""
        if self.by_position:
            df = rename_by_position(df, list(self.columns), self.name)
        require_columns(df, self.columns, self.name)
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate column names and types, and replace NaN with null in floating-point columns."""
        df = self.name_columns(df)
        dtypes = dict(df.dtypes)
        mismatches = [
            f"{name} is {dtypes[name]}, expected {data_type}"
            for name, data_type in self.columns.items()
            if dtypes[name] != data_type
        ]
        if mismatches:
            raise InputError(
                f"{self.name} has columns of the wrong type: {'; '.join(mismatches)}"
            )
        float_columns = [
            name for name, dtype in dtypes.items() if dtype in ("double", "float")
        ]
        return df.withColumns(
            {name: nan_to_null(column(name)) for name in float_columns}
        )


SALES_HISTORY = TableSchema(
    "sales_history",
    {
        "id": "bigint",
        "date": "date",
        "store_nbr": "bigint",
        "family": "string",
        "sales": "double",
        "promo_lines": "int",
    },
    filled=("id", "date"),
)
FORECAST_REQUESTS = TableSchema(
    "forecast_requests",
    {
        name: data_type
        for name, data_type in SALES_HISTORY.columns.items()
        if name != "sales"
    },
    filled=("id", "date"),
)
SALES_UPDATES = TableSchema(
    "sales_updates",
    {**SALES_HISTORY.columns, "reported_at": "timestamp_ntz"},
    filled=("id", "date", "reported_at"),
)
STORES = TableSchema(
    "stores",
    {
        "store_nbr": "bigint",
        "city": "string",
        "state": "string",
        "type": "string",
        "segment": "int",
    },
    filled=("store_nbr",),
)
HOLIDAY_EVENTS = TableSchema(
    "holiday_events",
    {
        "date": "date",
        "type": "string",
        "locale": "string",
        "locale_name": "string",
        "description": "string",
        "transferred": "boolean",
    },
    filled=("date", "transferred"),
)
OIL_QUOTES = TableSchema(
    "oil_quotes",
    {"quote_day": "date", "barrel_price": "double"},
    filled=("quote_day",),
    by_position=True,
)
UPLOAD_LINES = TableSchema(
    "upload_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    filled=("line_id", "file_name", "line_no", "line_text"),
)
SUBMISSION = TableSchema(
    "submission", {"id": "bigint", "sales": "double"}, filled=("id",)
)

FORECAST_INPUTS = (SALES_HISTORY, FORECAST_REQUESTS, STORES, HOLIDAY_EVENTS, OIL_QUOTES)
OPTIONAL_COLUMNS = ("promo_lines", "segment")


@dataclass(frozen=True)
class ColumnMapping:
    """Column overrides for a caller's history, requests and stores tables.

    Attributes:
        names: Mapping from canonical column names to the caller's names, where they differ.
        waived: Subset of ``OPTIONAL_COLUMNS`` that may be missing.
    """

    names: Mapping[str, str] = field(default_factory=dict)
    waived: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        known = [*SALES_HISTORY.columns, *STORES.columns]
        if unknown := [name for name in self.names if name not in known]:
            raise InputError(f"there are no columns {unknown} to rename")
        if len({self.names.get(name, name).lower() for name in known}) < len(
            set(known)
        ):
            raise InputError("two columns would have the same name")
        if not set(self.waived) <= set(OPTIONAL_COLUMNS):
            raise InputError(f"only {' and '.join(OPTIONAL_COLUMNS)} can be waived")

    def names_in(self, table: TableSchema) -> dict[str, str]:
        """Return the column name overrides that apply to a table."""
        is_mappable = table in (SALES_HISTORY, FORECAST_REQUESTS, STORES)
        return {
            k: v for k, v in self.names.items() if is_mappable and k in table.columns
        }


DEFAULT_COLUMN_MAPPING = ColumnMapping()
