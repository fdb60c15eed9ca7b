"""Synthetic test data for a small retail chain, with the edge cases found in real feeds."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast import Settings
from panelcast.sources import schemas

SMALL_MODEL_SETTINGS = Settings(trees=4)
TABLES = {
    table.name: table
    for table in (*schemas.FORECAST_INPUTS, schemas.SALES_UPDATES, schemas.UPLOAD_LINES)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

WIDE_STORE, UNKNOWN_STORE = 2**40, 99
STORES = [
    (1, "Alder", "North", "A", 1),
    (2, "Birch", "North", "B", 2),
    (3, "ALDER", "South", "b", None),
    (WIDE_STORE, None, None, None, 3),
    (7, "North", "West", "C", 4),
]
SERIES_LEVELS = {
    (1, "BREAD"): 900.0,
    (1, "Bread"): 40.0,
    (1, 'OILS, 12" JARS'): 7000.0,
    (2, "BREAD"): 300.0,
    (2, "BREAD "): 2500.0,
    (2, "NO. 2 `TEA`"): 5.0,
    (3, "BREAD"): 310.0,
    (3, "ÉCLAIRS"): 1500.0,
    (WIDE_STORE, "BREAD"): 320.0,
    (UNKNOWN_STORE, "BREAD"): 330.0,
    (None, "BREAD"): 60.0,
    (2, None): 70.0,
}
HOLIDAYS = [
    (date(2013, 2, 4), "Holiday", "National", "Country", "Lamp Day", False),
    (date(2017, 6, 5), "Holiday", "National", None, "Kite Day", False),
    (date(2017, 6, 5), "Holiday", "National", None, "Kite Day", False),
    (date(2017, 6, 5), "Eve", "Local", "Alder", None, False),
    (date(2017, 6, 6), "Holiday", "National", "Country", "Moved away", True),
    (date(2017, 6, 7), None, "Regional", "North", 'A "long", long day', False),
    (date(2017, 6, 8), "Holiday", "national", "Country", "Wrong case", False),
    (date(2017, 6, 9), "Holiday", "Local", "South", "A state as a city", False),
    (date(2017, 6, 12), "Holiday", None, None, None, False),
    (date(2017, 6, 13), "Holiday", "Regional", None, "No place", False),
    (date(2017, 6, 20), "Event", "Regional", "South", "Storm relief, day 1", False),
    (date(2017, 6, 22), "Event", "Regional", "South", "Storm relief, day 3", False),
    (date(2017, 7, 1), "Event", "National", "Country", "Earthquake", False),
    (date(2017, 7, 25), "Holiday", "Local", "Birch", "Bell Day", False),
    (date(2017, 8, 21), "Holiday", "Regional", "North", "Ferry Day", False),
]
# Synthetic CSV lines, many deliberately malformed, mapped to their expected status.
UPLOADED_LINES = {
    "1,2017-01-02,3,BREAD,4.5,6": "ok",
    '"2","2017-01-02","3","A, ""B""","-1e2","+6"': "ok",
    '3,2016-02-29,,"",,': "ok",
    "-9223372036854775808,2017-01-02,3, padded ,.5,2147483647": "ok",
    '4,2017-01-02,3,"' + 'long, ""text"" ' * 2000 + '",1,0': "ok",
    "": "skipped",
    "5,2017-01-02,3,BREAD,4": "bad_shape",
    "5,2017-01-02,3,BREAD,4,0,": "bad_shape",
    '5,2017-01-02,3,"CUT OFF,4,0': "bad_shape",
    " ": "bad_shape",
    "id,date,store_nbr,family,sales,promo_lines": "bad_value",
    "6,2017-02-29,3,BREAD,4,0": "bad_value",
    "6,02/01/2017,3,BREAD,4,0": "bad_value",
    "6,2017-1-2,3,BREAD,4,0": "bad_value",
    "6,0000-01-02,3,BREAD,4,0": "bad_value",
    "9223372036854775808,2017-01-02,3,BREAD,4,0": "bad_value",
    "6,2017-01-02, 3,BREAD,4,0": "bad_value",
    "6,2017-01-02,٣,BREAD,4,0": "bad_value",
    "6,2017-01-02,3,BREAD,NaN,0": "bad_value",
    "6,2017-01-02,3,BREAD,1e999,0": "bad_value",
    "6,2017-01-02,3,BREAD,4d,0": "bad_value",
    '6,2017-01-02,3,BREAD,"12,5",0': "bad_value",
    "6,2017-01-02,3,BREAD,4,2.5": "bad_value",
    "6,2017-01-02,3,BREAD,4,2147483648": "bad_value",
    "6,2017-01-02,3,BREAD,4,0\r": "bad_value",
    ",2017-01-02,3,BREAD,x,0": "bad_value",
    ",2017-01-02,3,BREAD,4,0": "missing_key",
    '7,"",3,BREAD,4,0': "missing_key",
}


def days(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all input tables."""
    rng = random.Random(5)
    return {
        "sales_history": _generate_history(rng),
        "forecast_requests": _generate_requests(rng),
        "stores": STORES,
        "holiday_events": HOLIDAYS,
        "oil_quotes": _generate_oil_quotes(rng),
        "sales_updates": _generate_updates(rng),
        "upload_lines": _generate_upload_lines(),
    }


def _generate_history(rng: random.Random) -> list[tuple]:
    early_dates = days(date(2012, 12, 29), date(2013, 2, 20))
    reports = []
    for day in early_dates + days(date(2017, 5, 1), date(2017, 8, 15)):
        for series, level in SERIES_LEVELS.items():
            n_versions = 6 if series == (1, "BREAD") else int(rng.random() > 0.04)
            for _ in range(n_versions):
                baseline = round(
                    level * (1.6 if day.weekday() >= 5 else 1) * rng.gauss(1, 0.05), 3
                )
                candidates = [baseline, None, math.nan, -3.0, 8 * baseline]
                (sales,) = rng.choices(candidates, [600, 1, 1, 2, 2])
                reports.append((day, *series, sales, rng.choice([0, 0, 1, 4, None])))
    reports += [(day, 3, "ENDED LONG AGO", 0.1, 0) for day in early_dates]
    reports += [
        (day, 1, "SELDOM", float(day.day), 0)
        for day in early_dates + [date(2017, 8, 15)]
    ]
    reports += [(date(2017, 8, 15), 2, "ONLY NULL", None, 0)]
    reports += [(date(2013, 1, 5), 2, "WARM-UP ONLY", 1.0, 0)]
    reports += [(date(2017, 9, 2), 2, "BREAD", 12.0, 0)]
    rows = [(report_id, *report) for report_id, report in enumerate(reports)]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    extra_series = [
        (3, "ENDED LONG AGO"),
        (1, "SELDOM"),
        (2, "ONLY NULL"),
        (1, "NEW"),
        (7, "BREAD"),
    ]
    requests = [
        (day, *series, rng.choice([0, 3, None]))
        for day in days(date(2017, 8, 15), date(2017, 9, 1))
        for series in [*SERIES_LEVELS, *extra_series]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]
    rng.shuffle(requests)
    return [(3_000_000_000 + index, *request) for index, request in enumerate(requests)]


def _generate_oil_quotes(rng: random.Random) -> list[tuple]:
    dates = days(date(2012, 12, 27), date(2012, 12, 31)) + days(
        date(2013, 1, 4), date(2013, 2, 8)
    )
    dates += days(date(2017, 5, 10), date(2017, 8, 25)) + [date(2017, 9, 1)]
    return [
        (
            day,
            rng.choices([round(rng.uniform(40, 60), 2), None, math.nan], [12, 1, 1])[0],
        )
        for day in dates
        if day.weekday() < 5
    ]


def _generate_updates(rng: random.Random) -> list[tuple]:
    dates = [
        date(2013, 1, 10),
        date(2015, 3, 3),
        *days(date(2017, 8, 9), date(2017, 8, 16)),
    ]
    report_ids = rng.sample(range(5_000_000_000, 5_000_001_000), 160)
    rows = [
        (
            report_id,
            rng.choice(dates),
            *rng.choice([*list(SERIES_LEVELS)[2:], (1, "NEW")]),
            rng.choice([None, math.nan, 0.0, 17.25, 480.0, 20000.0]),
            rng.choice([None, 2]),
            datetime(2017, 8, 14, 23, 30) + timedelta(hours=rng.choice([0, 1, 24, 50])),
        )
        for report_id in report_ids
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _generate_upload_lines() -> list[tuple]:
    header = ",".join(schemas.SALES_HISTORY.columns)
    lines_by_file = {
        "mixed.csv": [header, *UPLOADED_LINES, *UPLOADED_LINES],
        "whole.csv": [header, "1,2017-01-02,3,7,4,", "2,2017-01-03,3,8,5,"],
        "gappy.csv": [header, "1,2017-01-02,,BREAD,4.5,1", "2,2017-01-03,3,BREAD,5,1"],
        "header only.csv": [header],
        "broken.csv": [header, "1,2"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
