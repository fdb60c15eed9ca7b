"""Tests for CSV files with custom column names or an unknown schema."""

from __future__ import annotations

import csv
import math

import pytest

from panelcast import InputError
from panelcast.plans import profiling
from panelcast.sources.schemas import ColumnMapping
from tests import chain

CUSTOM_COLUMN_NAMES = {
    "date": "sold_on",
    "store_nbr": "shop",
    "sales": "units.sold",
    "type": "format",
}
CUSTOM_COLUMN_MAPPING = ColumnMapping(
    CUSTOM_COLUMN_NAMES, waived=("promo_lines", "segment")
)
HEADERS = {
    "sales_history": ["id", "sold_on", "shop", "family", "units.sold"],
    "forecast_requests": ["id", "sold_on", "shop", "family"],
    "stores": ["shop", "city", "state", "format", "cluster"],
    "holiday_events": [
        "date",
        "type",
        "locale",
        "locale_name",
        "description",
        "transferred",
    ],
    "oil_quotes": ["date", "price"],
}


@pytest.fixture(scope="module")
def own_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("own")
    tables = chain.generate_messy_tables()
    for name, header in HEADERS.items():
        with (data_dir / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [header, *(row[: len(header)] for row in tables[name])]
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "options",
    [{"names": {"dat": "day"}}, {"names": {"date": "ID"}}, {"waived": ("sales",)}],
)
def test_invalid_column_mapping_raises(options):
    with pytest.raises(InputError):
        ColumnMapping(**options)


def test_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("nothing\n")
    (tmp_path / "mixed.csv").write_text(
        "whole,gappy,huge,flag,maybe,day,a.b\n"
        '+3,1,9223372036854775808,TRUE,true,2017-01-02," 1"\n'
        '-9,NaN,-Infinity,false,"",2016-12-31,"é, ""x"""\n'
        "-9,2,1e2,False,false,,nan\n"
    )
    profile_df = profiling.profile_unknown_csv(spark, str(tmp_path))
    assert list(map(tuple, profile_df.collect())) == [
        ("empty", "nothing", 1, "float", 0, 1, 0, None, None, None, None),
        ("mixed", "whole", 1, "integer", 3, 7, 0, -9, 3, None, None),
        ("mixed", "gappy", 2, "float", 3, 7, 1, 1, 2, None, None),
        ("mixed", "huge", 3, "float", 3, 7, 0, -math.inf, 2.0**63, None, None),
        ("mixed", "flag", 4, "boolean", 3, 7, 0, None, None, None, None),
        ("mixed", "maybe", 5, "text", 3, 7, 1, None, None, "false", "true"),
        ("mixed", "day", 6, "text", 3, 7, 1, None, None, "2016-12-31", "2017-01-02"),
        ("mixed", "a.b", 7, "text", 3, 7, 0, None, None, " 1", 'é, "x"'),
    ]
    assert profiling.profile_unknown_csv(spark, f"{tmp_path}/mixed.csv").count() == 7
    with pytest.raises(InputError, match="no CSV files"):
        profiling.profile_unknown_csv(spark, f"{tmp_path}/absent.csv")
