"""DuckDB SQL equivalents of each stream's output table after all files have been processed."""

from panelcast.plans.common_sql import (
    ENRICHED_COLUMNS,
    FEATURED_PANEL,
    JOIN_ALL_LOOKUPS,
    LATEST_REPORTS,
    TIME_FEATURE_NAMES,
    UPDATES,
)
from panelcast.plans.loading_sql import PARSED_LINES

STREAM_ENRICH_UPDATES = f"""
SELECT DISTINCT id, date, store_nbr, family, sales, promo_lines, city, state, type,
       {ENRICHED_COLUMNS}
FROM {UPDATES} {JOIN_ALL_LOOKUPS}
"""

STREAM_LATEST_FIGURES = f"""
SELECT store_nbr, family, date, id, sales, promo_lines, reported_at FROM {LATEST_REPORTS}
"""

STREAM_DAILY_FAMILY_TOTALS = f"""
SELECT date, family, count(*) AS stores_reporting, count(*) - count(sales) AS stores_missing,
       coalesce(sum(sales), 0) AS total_sales
FROM {LATEST_REPORTS} GROUP BY ALL
"""

STREAM_REPORT_DELAYS = """
SELECT report_day, count(*) AS reports, count(*) FILTER (delay > 1) AS late_reports,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (
    SELECT DISTINCT id, reported_at::DATE AS report_day, report_day - date AS delay
    FROM sales_updates
)
GROUP BY report_day
"""

STREAM_LOAD_UPLOADS = f"""
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'bad_shape') AS bad_shape,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'missing_key') AS missing_key,
       min(date) FILTER (status = 'ok') AS first_date, max(date) FILTER (status = 'ok') AS last_date
FROM {PARSED_LINES} GROUP BY file_name
"""

STREAM_SERIES_SNAPSHOT = f"""
SELECT store_nbr, family, date, sales, {TIME_FEATURE_NAMES} FROM {FEATURED_PANEL}
QUALIFY date = max(date) OVER (PARTITION BY store_nbr, family)
"""
