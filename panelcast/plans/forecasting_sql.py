"""DuckDB SQL equivalent of the recursive moving-average forecast, which needs no trained model."""

from panelcast.plans.common_sql import PANEL

RECURSIVE_MEAN_FORECAST = f"""
WITH RECURSIVE steps AS (
    SELECT store_nbr, family, 0 AS horizon_day, list(sales ORDER BY date DESC)[:14] AS newest_first
    FROM {PANEL} WHERE sales IS NOT NULL AND date <= DATE '2017-08-15' GROUP BY store_nbr, family
    UNION ALL
    SELECT store_nbr, family, horizon_day + 1, ([list_avg(newest_first)] || newest_first)[:14]
    FROM steps WHERE horizon_day < 16
)
SELECT store_nbr, family, DATE '2017-08-15' + horizon_day AS date, horizon_day,
       newest_first[1] AS prediction
FROM steps WHERE horizon_day > 0
"""
