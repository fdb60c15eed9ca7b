"""DuckDB SQL equivalents of the panel jobs."""

from panelcast.plans.common_sql import (
    HISTORY,
    SERIES_WINDOW,
    LATEST_REPORTS,
    PANEL,
    TIME_FEATURE_COLUMNS,
)

CLEAN_PANEL = f"""
SELECT store_nbr, family, date, id, sales, promo_lines, raw_rows, versions, conflicting
FROM {PANEL} JOIN (
    SELECT store_nbr, family, date, count(*) AS raw_rows, count(DISTINCT id) AS versions,
           count(DISTINCT sales) > 1 AS conflicting
    FROM {HISTORY} GROUP BY ALL
) USING (store_nbr, family, date)
"""

UPSERT_SALES_UPDATES = f"""
SELECT store_nbr, family, date,
       if(new.id IS NULL, old.id, new.id) AS id,
       if(new.id IS NULL, old.sales, new.sales) AS sales,
       if(new.id IS NULL, old.promo_lines, new.promo_lines) AS promo_lines,
       CASE WHEN new.id IS NULL THEN 'kept' WHEN old.id IS NULL THEN 'inserted' ELSE 'updated' END
           AS action
FROM {PANEL} AS old FULL JOIN {LATEST_REPORTS} AS new USING (store_nbr, family, date)
"""

REFRESH_TIME_FEATURES = f"""
SELECT store_nbr, family, date, sales, {TIME_FEATURE_COLUMNS}, action <> 'kept' AS touched
FROM ({UPSERT_SALES_UPDATES})
QUALIFY bool_or(action <> 'kept') OVER ({SERIES_WINDOW} ROWS 27 PRECEDING)
"""

STACK_HISTORY_AND_REQUESTS = f"""
SELECT 'history' AS source, id, date, store_nbr, family, sales, promo_lines,
       NULL::INT AS horizon_day
FROM {HISTORY}
UNION ALL
SELECT 'request', id, date, store_nbr, family, 0, promo_lines, (date - DATE '2017-08-15')::INT
FROM forecast_requests
"""

SERIES_GAPS = f"""
SELECT store_nbr, family, previous + 1 AS gap_start, date - 1 AS gap_end,
       (date - previous - 1)::INT AS missing_days
FROM (SELECT *, lag(date) OVER ({SERIES_WINDOW}) AS previous FROM {PANEL})
WHERE date - previous > 1
"""

DENSIFY_SERIES = f"""
WITH panel AS (SELECT * FROM {PANEL} WHERE date BETWEEN DATE '2013-01-01' AND DATE '2017-08-31'),
days AS (
    SELECT store_nbr, family,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM panel GROUP BY store_nbr, family
),
neighbours AS (
    SELECT store_nbr, family, date, sales,
        last_value(sales IGNORE NULLS) OVER ({SERIES_WINDOW}) AS forward_fill,
        first_value(sales IGNORE NULLS) OVER (
            {SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS backward_fill
    FROM days LEFT JOIN panel USING (store_nbr, family, date)
)
SELECT *, coalesce((forward_fill + backward_fill) / 2, forward_fill, backward_fill) AS filled_sales
FROM neighbours
"""
