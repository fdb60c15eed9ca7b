"""DuckDB SQL equivalent of the exploration report."""

from panelcast.plans.common_sql import DAILY_OIL_PRICES
from panelcast.plans.distributions_sql import SALES_HISTOGRAM, SERIES_MEAN_BOX_STATS
from panelcast.plans.enrichment_sql import ENRICH_HISTORY
from panelcast.plans.features_sql import CAPPED_FEATURE_TABLE
from panelcast.plans.patterns_sql import SALES_BY_WEEKDAY

EXPLORATION_REPORT = f"""
SELECT 'rows' AS section, 'sales_history' AS item, count(*)::DOUBLE AS value FROM sales_history
UNION ALL SELECT 'rows', 'oil_quotes', count(*) FROM oil_quotes
UNION ALL
SELECT 'oil_missing', 'raw', count(*) FROM oil_quotes
WHERE barrel_price IS NULL OR isnan(barrel_price)
UNION ALL SELECT 'oil_missing', 'filled', count(*) - count(oil_price) FROM {DAILY_OIL_PRICES}
UNION ALL
SELECT 'box_' || variant,
       unnest(['q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'outliers']),
       unnest([q1, median, q3, whisker_low, whisker_high, outliers])
FROM ({SERIES_MEAN_BOX_STATS})
UNION ALL SELECT 'histogram', bin::TEXT, row_count FROM ({SALES_HISTOGRAM})
UNION ALL
SELECT 'is_holiday', unnest(['true', 'false']),
       unnest([count(*) FILTER (is_holiday), count(*) FILTER (NOT is_holiday)])
FROM ({ENRICH_HISTORY})
UNION ALL SELECT 'weekday', day_of_week::TEXT, total_sales FROM ({SALES_BY_WEEKDAY})
UNION ALL
SELECT 'feature_nulls', item, value
FROM (SELECT count(*) - count(COLUMNS('lagged|rolling')) FROM ({CAPPED_FEATURE_TABLE}))
UNPIVOT (value FOR item IN (COLUMNS(*)))
"""
