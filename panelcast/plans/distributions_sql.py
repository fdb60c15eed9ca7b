"""DuckDB reference queries for the exact distribution jobs."""

from panelcast.plans.common_sql import CAPPED_SALES, HAS_SERIES_KEY, HISTORY, PANEL

SERIES_MEANS = f"""
SELECT store_nbr, family, count(*) AS row_count, avg(sales) AS raw_mean,
       avg({CAPPED_SALES}) AS capped_mean
FROM {HISTORY} WHERE {HAS_SERIES_KEY} GROUP BY ALL
"""

SERIES_MEAN_BOX_STATS = f"""
WITH means AS (
    SELECT 'raw' AS variant, raw_mean AS mean FROM ({SERIES_MEANS})
    UNION ALL SELECT 'capped', capped_mean FROM ({SERIES_MEANS})
    UNION ALL VALUES ('raw', NULL), ('capped', NULL)
),
fenced AS (
    SELECT *, quantile_cont(mean, 0.25) OVER peers AS q1, median(mean) OVER peers AS median,
           quantile_cont(mean, 0.75) OVER peers AS q3,
           mean BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM means WINDOW peers AS (PARTITION BY variant)
)
SELECT variant, count(mean) AS series_count, q1, median, q3,
       least(min(mean) FILTER (inside), q1) AS whisker_low,
       greatest(max(mean) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY variant, q1, median, q3
"""

OUTLIER_SERIES = f"""
WITH scoped AS (SELECT unnest(['all', 'family']) AS scope, * FROM ({SERIES_MEANS}))
SELECT scope, store_nbr, family, raw_mean,
       quantile_cont(raw_mean, 0.25) OVER peers AS q1,
       quantile_cont(raw_mean, 0.75) OVER peers AS q3,
       CASE WHEN raw_mean < q1 - 1.5 * (q3 - q1) THEN 'low'
            WHEN raw_mean > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM scoped
WINDOW peers AS (PARTITION BY scope, if(scope = 'family', family, NULL))
QUALIFY side IS NOT NULL
"""

SALES_HISTOGRAM = f"""
WITH capped AS (SELECT {CAPPED_SALES} AS sales FROM {HISTORY}),
span AS (
    SELECT if(min(sales) = max(sales), 0.5, 0) AS margin,
           min(sales) - margin AS lo, max(sales) + margin AS hi
    FROM capped HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 10 AS lower_edge,
           if(bin = 9, hi, lo + (bin + 1) * (hi - lo) / 10) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS bin FROM span)
)
SELECT *, (
    SELECT count(*) FROM capped WHERE sales >= lower_edge AND (sales < upper_edge OR bin = 9)
) AS row_count
FROM bins
"""

CAP_IMPACT = f"""
SELECT family, year(date)::INT AS year, count(*) AS row_count,
       count(*) FILTER (sales > 10000) AS rows_above, count(*) - count(sales) AS rows_missing,
       coalesce(sum(sales), 0) AS total_sales,
       coalesce(sum(sales - 10000) FILTER (sales > 10000), 0) AS sales_cut
FROM {PANEL} GROUP BY ALL
"""
