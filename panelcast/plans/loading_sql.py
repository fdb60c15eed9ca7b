"""DuckDB SQL equivalents of the ingestion jobs."""

from panelcast.plans.common_sql import HAS_SERIES_KEY, HISTORY, IS_KNOWN_STORE

FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
LINE_PATTERN = ",".join([FIELD_PATTERN] * 6)
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

SPLIT_LINES = f"""(
    SELECT *, line_no = 1 OR line_text = '' AS skipped,
        regexp_full_match(line_text, '{LINE_PATTERN}') AS well_shaped,
        list_transform(
            [{", ".join(f"regexp_extract(line_text, '^{LINE_PATTERN}$', {n})" for n in range(1, 7))}],
            lambda text: nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
        ) AS fields
    FROM upload_lines
)"""

PARSED_LINES = f"""(
    WITH typed AS (
        SELECT *,
            if(regexp_full_match(fields[1], '{INTEGER_PATTERN}'),
               try_cast(fields[1] AS BIGINT), NULL) AS id,
            if(regexp_full_match(fields[2], '{ISO_DATE_PATTERN}') AND fields[2] >= '0001',
               try_cast(fields[2] AS DATE), NULL) AS date,
            if(regexp_full_match(fields[3], '{INTEGER_PATTERN}'),
               try_cast(fields[3] AS BIGINT), NULL) AS store_nbr,
            fields[4] AS family,
            if(regexp_full_match(fields[5], '{DECIMAL_PATTERN}')
               AND isfinite(try_cast(fields[5] AS DOUBLE)),
               try_cast(fields[5] AS DOUBLE), NULL) AS sales,
            if(regexp_full_match(fields[6], '{INTEGER_PATTERN}'),
               try_cast(fields[6] AS INT), NULL) AS promo_lines
        FROM {SPLIT_LINES}
    )
    SELECT *, CASE
        WHEN skipped THEN 'skipped'
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN list_count(fields) > list_count(
            [id::TEXT, date::TEXT, store_nbr::TEXT, family, sales::TEXT, promo_lines::TEXT]
        ) THEN 'bad_value'
        WHEN id IS NULL OR date IS NULL THEN 'missing_key'
        ELSE 'ok' END AS status
    FROM typed
)"""

LOAD_SALES_CSV = f"""
SELECT line_id, file_name, status,
       if(status = 'ok', COLUMNS(['id', 'date', 'store_nbr', 'family', 'sales', 'promo_lines']),
          NULL)
FROM {PARSED_LINES} WHERE NOT skipped
"""

INFER_UPLOAD_TYPES = f"""
WITH cells AS (
    SELECT file_name, unnest(fields) AS text,
           unnest(['id', 'date', 'store_nbr', 'family', 'sales', 'promo_lines']) AS column_name
    FROM {SPLIT_LINES} WHERE well_shaped AND NOT skipped
)
SELECT file_name, column_name, CASE
        WHEN bool_and(try_cast(text AS BIGINT) IS NOT NULL AND regexp_full_match(text, '{INTEGER_PATTERN}'))
            THEN 'integer'
        WHEN bool_and(text IS NULL OR (
            regexp_full_match(text, '{DECIMAL_PATTERN}')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        )) THEN 'float'
        ELSE 'text' END AS inferred_type,
    count(text) AS present, count(*) - count(text) AS missing
FROM cells GROUP BY file_name, column_name
"""

KEY_VIOLATION_COUNTS = f"""
    count(*) FILTER (NOT ({HAS_SERIES_KEY})) AS null_key,
    count(*) FILTER (store_nbr IS NOT NULL AND NOT {IS_KNOWN_STORE}) AS unknown_store,
    count(*) FILTER ({HAS_SERIES_KEY})
        - count(DISTINCT (store_nbr, family, date)) FILTER ({HAS_SERIES_KEY}) AS repeated_key
"""

VALIDATE_INPUTS = f"""
WITH counts AS (
    SELECT 'sales_history' AS table_name, count(*) AS total_rows, {KEY_VIOLATION_COUNTS},
        count(*) FILTER (date NOT BETWEEN DATE '2013-01-01' AND DATE '2017-08-15') AS out_of_span,
        count(*) FILTER (sales IS NULL) AS missing_sales,
        count(*) FILTER (sales < 0) AS negative_sales
    FROM {HISTORY}
    UNION ALL BY NAME
    SELECT 'forecast_requests' AS table_name, count(*) AS total_rows, {KEY_VIOLATION_COUNTS},
        count(*) FILTER (date NOT BETWEEN DATE '2017-08-16' AND DATE '2017-08-31') AS out_of_span
    FROM forecast_requests
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS total_rows,
        count(*) FILTER (city IS NULL OR state IS NULL OR type IS NULL) AS missing_attribute
    FROM stores
    UNION ALL BY NAME
    SELECT 'holiday_events' AS table_name, count(*) AS total_rows,
        count(*) FILTER (coalesce(locale, '') NOT IN ('National', 'Regional', 'Local'))
            AS bad_locale,
        count(*) FILTER (
            locale = 'Regional' AND NOT EXISTS (FROM stores WHERE state = locale_name)
            OR locale = 'Local' AND NOT EXISTS (FROM stores WHERE city = locale_name)
        ) AS unmatched_place
    FROM holiday_events
    UNION ALL BY NAME
    SELECT 'oil_quotes' AS table_name, count(*) AS total_rows,
        count(*) FILTER (barrel_price IS NULL OR isnan(barrel_price)) AS missing_price
    FROM oil_quotes
)
SELECT table_name, rule, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME rule VALUE bad_rows)
"""
