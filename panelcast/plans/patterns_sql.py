"""DuckDB SQL equivalents of the sales pattern jobs."""

from panelcast.plans.common_sql import (
    CALENDAR_PARTS,
    CAPPED_SALES,
    HISTORY,
    SERIES_WINDOW,
    IS_HOLIDAY,
    JOIN_STORES_AND_HOLIDAYS,
    IS_KNOWN_STORE,
    DAILY_OIL_PRICES,
    PANEL,
)

SALES_BY_WEEKDAY = f"""
SELECT day_of_week, is_weekend, count(*) AS row_count, sum({CAPPED_SALES}) AS total_sales
FROM (SELECT *, {CALENDAR_PARTS} FROM {HISTORY}) WHERE {IS_KNOWN_STORE} GROUP BY ALL
"""

HOLIDAY_WEEKEND_UPLIFT = f"""
WITH means AS (
    SELECT family,
           if({IS_HOLIDAY}, 'holiday', if(isodow(date) >= 6, 'weekend', 'weekday')) AS day_kind,
           count(*) AS row_count, avg(sales) AS mean_sales
    FROM {PANEL} {JOIN_STORES_AND_HOLIDAYS} WHERE sales IS NOT NULL GROUP BY ALL
)
SELECT means.*, means.mean_sales / nullif(usual.mean_sales, 0) AS uplift
FROM means LEFT JOIN means AS usual ON usual.family = means.family AND usual.day_kind = 'weekday'
"""

OIL_SALES_CORRELATION = f"""
SELECT family, count(*) AS days,
       nullif(corr(sales, oil_price), 'NaN'::DOUBLE) AS price_correlation,
       nullif(corr(sales, oil_change), 'NaN'::DOUBLE) AS change_correlation
FROM (SELECT family, date, avg(sales) AS sales FROM {PANEL} WHERE sales IS NOT NULL GROUP BY ALL)
JOIN {DAILY_OIL_PRICES} USING (date)
WHERE oil_change IS NOT NULL GROUP BY family
"""

MONTHLY_SALES_ROLLUP = f"""
SELECT month_start,
       ['store', 'city', 'state', 'chain'][1 + bit_count(grouping(state, city, store_nbr))]
           AS level,
       state, city, store_nbr, count(*) AS row_count, coalesce(sum(sales), 0) AS total_sales
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM {PANEL})
JOIN stores USING (store_nbr)
GROUP BY month_start, ROLLUP (state, city, store_nbr)
"""

SERIES_AUTOCORRELATION = f"""
WITH paired AS (
    SELECT *, lag(sales, lag_rows) OVER (PARTITION BY store_nbr, family, lag_rows ORDER BY date)
                  AS earlier
    FROM (SELECT *, unnest([1, 2, 7, 14, 28]) AS lag_rows FROM {PANEL})
)
SELECT store_nbr, family, lag_rows, count(sales + earlier) AS pairs,
       nullif(corr(sales, earlier), 'NaN'::DOUBLE) AS correlation
FROM paired GROUP BY ALL
"""

SALES_SPIKES = f"""
SELECT store_nbr, family, date, sales, avg(sales) OVER earlier AS prior_mean,
       stddev(sales) OVER earlier AS prior_stddev, (sales - prior_mean) / prior_stddev AS score
FROM {PANEL}
WINDOW earlier AS ({SERIES_WINDOW} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(sales) OVER earlier = 28 AND min(sales) OVER earlier < max(sales) OVER earlier
    AND abs(score) > 3
"""
