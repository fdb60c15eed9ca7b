"""DuckDB SQL equivalents of the profiling jobs."""

from panelcast.plans.common_sql import (
    FEATURED_PANEL,
    HAS_SERIES_KEY,
    INDICATOR_NAMES,
    IS_HOLIDAY,
    JOIN_STORES_AND_HOLIDAYS,
    IS_KNOWN_STORE,
    PANEL,
    TIME_FEATURE_NAMES,
)
from panelcast.plans.features_sql import CAPPED_FEATURE_TABLE, TRAINING_TABLE
from panelcast.sources.schemas import FORECAST_INPUTS

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS column_no,
           '{dtype}' AS data_type, count(*) AS row_count, {len(table.columns)} AS column_count,
           count(*) FILTER ({name} IS NULL OR ('{dtype}' = 'double' AND {name}::TEXT LIKE '%nan'))
               AS missing,
           row_count - missing AS present
    FROM {table.name}
    """
    for table in FORECAST_INPUTS
    for position, (name, dtype) in enumerate(table.columns.items(), start=1)
)

NULL_COUNTS = f"""
WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({CAPPED_FEATURE_TABLE})),
types AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {CAPPED_FEATURE_TABLE})
)
SELECT types.*, row_count, (count(*) OVER ())::INT AS column_count,
       row_count - present AS missing, present
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present)
JOIN types USING (column_name)
"""

DATE_SPINE = f"""
SELECT date, count(id) AS series_reporting, coalesce(sum(sales), 0) AS total_sales
FROM (
    SELECT day::DATE AS date
    FROM generate_series(DATE '2013-01-01', DATE '2017-08-15', INTERVAL 1 DAY) AS days(day)
)
LEFT JOIN {PANEL} USING (date) GROUP BY date
"""

COVERAGE_COLUMNS = """
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_present,
    coalesce(last_date - first_date + 1, 0) - days_present AS days_absent
"""

DATE_COVERAGE = f"""
SELECT 'sales_history' AS table_name, {COVERAGE_COLUMNS} FROM sales_history
UNION ALL SELECT 'forecast_requests', {COVERAGE_COLUMNS} FROM forecast_requests
UNION ALL SELECT 'holiday_events', {COVERAGE_COLUMNS} FROM holiday_events
UNION ALL SELECT 'oil_quotes', {COVERAGE_COLUMNS} FROM oil_quotes AS quotes(date, price)
"""

CATEGORY_VALUE_COUNTS = f"""
WITH categories AS (
    SELECT family, city, state, type, {IS_HOLIDAY}::TEXT AS is_holiday
    FROM sales_history {JOIN_STORES_AND_HOLIDAYS}
)
SELECT column_name, value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS place
FROM (UNPIVOT categories ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

INSPECT_HOLIDAY_DAY = f"""
SELECT id, date, city, state, {IS_HOLIDAY} AS is_holiday
FROM sales_history {JOIN_STORES_AND_HOLIDAYS}
WHERE date = DATE '2017-07-25' ORDER BY id LIMIT 10
"""

LAST_FEATURE_ROWS = f"""
SELECT (row_number() OVER (ORDER BY id))::INT AS row_no, id, store_nbr, family, date, sales,
       {TIME_FEATURE_NAMES}
FROM (SELECT * FROM {FEATURED_PANEL} WHERE {IS_KNOWN_STORE} ORDER BY id DESC LIMIT 4)
"""

REQUEST_READINESS = f"""
WITH asked AS (
    SELECT store_nbr, family, count(*) AS requests, count(DISTINCT date) AS days
    FROM forecast_requests GROUP BY ALL
),
latest AS (
    SELECT * FROM {FEATURED_PANEL} WHERE date <= DATE '2017-08-15'
    QUALIFY date = max(date) OVER (PARTITION BY store_nbr, family)
)
SELECT store_nbr, family, requests, days, date AS last_history_date, CASE
    WHEN NOT ({HAS_SERIES_KEY}) THEN 'null_key'
    WHEN NOT {IS_KNOWN_STORE} THEN 'unknown_store'
    WHEN date IS NULL THEN 'no_history'
    WHEN date < DATE '2017-08-15' THEN 'no_snapshot'
    WHEN list_count([{TIME_FEATURE_NAMES}]) < 4 THEN 'incomplete_features'
    ELSE 'ready' END AS status
FROM asked LEFT JOIN latest USING (store_nbr, family)
"""

TRAINING_FEATURE_PROFILE = f"""
WITH training AS ({TRAINING_TABLE} UNION ALL BY NAME SELECT NULL AS label),
cells AS (
    SELECT feature, value, label
    FROM (SELECT COLUMNS(* EXCLUDE (store_nbr, family, date, indicators))::DOUBLE FROM training)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
    UNION ALL
    SELECT feature, list_contains(indicators, feature)::DOUBLE, label
    FROM (SELECT indicators, label, unnest({INDICATOR_NAMES}) AS feature FROM training)
)
SELECT feature, count(value) AS present, count(label) - count(value) AS missing,
       avg(value) AS mean, nullif(corr(value, label), 'NaN'::DOUBLE) AS label_correlation
FROM cells GROUP BY feature
"""
