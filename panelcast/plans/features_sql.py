"""DuckDB SQL equivalents of the feature jobs."""

from panelcast.plans.common_sql import (
    CALENDAR_PARTS,
    CAPPED_SALES,
    ENRICHED_COLUMNS,
    FEATURED_PANEL,
    HISTORY,
    SERIES_WINDOW,
    INDICATOR_NAMES,
    INDICATORS,
    IS_HOLIDAY,
    JOIN_ALL_LOOKUPS,
    JOIN_STORES_AND_HOLIDAYS,
    IS_KNOWN_STORE,
    PANEL,
    TIME_FEATURE_COLUMNS,
    TIME_FEATURE_NAMES,
    UPDATES,
)

TIME_FEATURES = f"""
SELECT id, store_nbr, family, date, sales, promo_lines, {TIME_FEATURE_NAMES} FROM {FEATURED_PANEL}
"""

LEAK_FREE_TIME_FEATURES = f"""
SELECT store_nbr, family, date, sales, lagged_sales_1, lagged_sales_2,
       lag(rolling_mean_14_days) OVER ({SERIES_WINDOW}) AS rolling_mean_14_days,
       lag(rolling_mean_28_days) OVER ({SERIES_WINDOW}) AS rolling_mean_28_days
FROM {FEATURED_PANEL}
"""

CALENDAR_DAY_TIME_FEATURES = f"""
WITH reaching AS (
    SELECT store_nbr, family, date + age::INT AS date, sales AS earlier, age
    FROM (SELECT *, unnest(range(28)) AS age FROM {PANEL})
)
SELECT store_nbr, family, date,
       max(earlier) FILTER (age = 1) AS lagged_sales_1,
       max(earlier) FILTER (age = 2) AS lagged_sales_2,
       avg(earlier) FILTER (age < 14) AS rolling_mean_14_days,
       avg(earlier) AS rolling_mean_28_days,
       count(earlier) FILTER (age < 14)::INT AS observed_14_days,
       count(earlier)::INT AS observed_28_days
FROM {PANEL} JOIN reaching USING (store_nbr, family, date)
GROUP BY ALL
"""

ROLLING_MEDIAN_STDDEV = f"""
SELECT store_nbr, family, date,
    if(list_count(last_14) = 14, (last_14[7] + last_14[8]) / 2, NULL) AS rolling_median_14_days,
    if(list_count(last_28) = 28, (last_28[14] + last_28[15]) / 2, NULL) AS rolling_median_28_days,
    if(list_count(last_14) = 14, list_stddev_samp(last_14), NULL) AS rolling_stddev_14_days,
    if(list_count(last_28) = 28, list_stddev_samp(last_28), NULL) AS rolling_stddev_28_days
FROM (
    SELECT *, list_sort(list(sales) OVER ({SERIES_WINDOW} ROWS 13 PRECEDING)) AS last_14,
              list_sort(list(sales) OVER ({SERIES_WINDOW} ROWS 27 PRECEDING)) AS last_28
    FROM {PANEL}
)
"""

ATTACH_TIME_FEATURES = f"""
SELECT store_nbr, family, date, x.id AS id_x, x.sales AS sales_x, x.promo_lines AS promo_lines_x,
       reported_at, y.id AS id_y, y.sales AS sales_y, y.promo_lines AS promo_lines_y,
       {TIME_FEATURE_NAMES}
FROM {UPDATES} AS x JOIN {FEATURED_PANEL} AS y USING (store_nbr, family, date)
"""

FROZEN_HORIZON_FEATURES = f"""
SELECT id, store_nbr, family, date, {TIME_FEATURE_NAMES}
FROM forecast_requests LEFT JOIN (
    SELECT store_nbr, family, {TIME_FEATURE_NAMES} FROM {FEATURED_PANEL}
    WHERE date = DATE '2017-08-15'
) USING (store_nbr, family)
WHERE date BETWEEN DATE '2017-08-16' AND DATE '2017-08-31' AND {IS_KNOWN_STORE}
"""

CAPPED_FEATURE_TABLE = f"""
SELECT id, store_nbr, family, date, sales, city, state, type, {IS_HOLIDAY} AS is_holiday,
       day_of_week, is_weekend, month, {TIME_FEATURE_COLUMNS}
FROM (SELECT * REPLACE ({CAPPED_SALES} AS sales), {CALENDAR_PARTS} FROM {PANEL})
{JOIN_STORES_AND_HOLIDAYS}
"""

TRAINING_TABLE = f"""
SELECT store_nbr, family, date, promo_lines, {ENRICHED_COLUMNS}, {INDICATORS},
       {TIME_FEATURE_NAMES}, {CAPPED_SALES} AS label
FROM (SELECT *, {INDICATOR_NAMES} AS known_names FROM {FEATURED_PANEL}) {JOIN_ALL_LOOKUPS}
WHERE date > DATE '2013-01-28'
"""

NUMERIC_FEATURE = "COLUMNS(* EXCLUDE (store_nbr, family, date, is_weekend, is_holiday, indicators, label))"

MIN_MAX_SCALED_FEATURES = f"""
SELECT store_nbr, family, date,
       ({NUMERIC_FEATURE} - min({NUMERIC_FEATURE}) OVER ())
       / coalesce(nullif(max({NUMERIC_FEATURE}) OVER () - min({NUMERIC_FEATURE}) OVER (), 0), 1)
FROM ({TRAINING_TABLE})
"""

MAP_SALES_VALUES = f"SELECT id, sales, {CAPPED_SALES} AS mapped FROM {HISTORY}"

PER_SERIES_APPLY = f"""
WITH RECURSIVE numbered AS (
    SELECT store_nbr, family, date, sales, (row_number() OVER ({SERIES_WINDOW}))::INT AS row_no
    FROM {PANEL}
),
walk AS (
    SELECT *, sales AS smoothed FROM numbered WHERE row_no = 1
    UNION ALL
    SELECT next.*, coalesce(0.3 * next.sales + 0.7 * smoothed, smoothed, next.sales)
    FROM walk JOIN numbered AS next
      ON next.store_nbr = walk.store_nbr AND next.family = walk.family
     AND next.row_no = walk.row_no + 1
)
SELECT * FROM walk
"""
