"""DuckDB SQL equivalents of the enrichment jobs."""

from panelcast.operators.disasters import DISASTER_PATTERN
from panelcast.plans.common_sql import (
    CALENDAR_PARTS,
    ENRICHED_COLUMNS,
    HISTORY,
    INDICATOR_NAMES,
    INDICATORS,
    JOIN_ALL_LOOKUPS,
    DAILY_OIL_PRICES,
    PANEL,
    STORE_HOLIDAYS,
    VOCABULARY,
)

ENRICH_HISTORY = f"""
SELECT date, store_nbr, family, sales, promo_lines, {ENRICHED_COLUMNS}, {INDICATORS}
FROM (SELECT *, {INDICATOR_NAMES} AS known_names FROM {HISTORY}) {JOIN_ALL_LOOKUPS}
"""

ENRICH_REQUESTS = f"""
SELECT id, date, store_nbr, family, 0::DOUBLE AS sales, promo_lines, {ENRICHED_COLUMNS},
       {INDICATORS}
FROM (SELECT *, {INDICATOR_NAMES} AS known_names FROM forecast_requests) {JOIN_ALL_LOOKUPS}
"""

ONE_HOT_VOCABULARY = f"""
SELECT column_name, value, dropped,
       if(dropped, NULL, column_name || '_' || value) AS indicator,
       if(dropped, NULL, row_number() OVER (PARTITION BY dropped ORDER BY column_no, value) - 1)
           ::INT AS feature_no
FROM {VOCABULARY}
"""

STORE_ENRICH = f"SELECT * FROM {HISTORY} JOIN stores USING (store_nbr)"

CALENDAR_FEATURES = f"SELECT *, {CALENDAR_PARTS} FROM {HISTORY}"

HOLIDAY_FLAG = """
WITH held AS (SELECT date AS day, locale, locale_name FROM holiday_events WHERE NOT transferred)
SELECT *, is_national OR is_regional OR is_local AS is_holiday
FROM (
    SELECT id, date, store_nbr, city, state,
        EXISTS (FROM held WHERE day = date AND locale = 'National') AS is_national,
        EXISTS (
            FROM held WHERE day = date AND locale = 'Regional' AND locale_name = state
        ) AS is_regional,
        EXISTS (FROM held WHERE day = date AND locale = 'Local' AND locale_name = city) AS is_local
    FROM sales_history LEFT JOIN stores USING (store_nbr)
)
"""

OIL_DAILY_FILLED = f"SELECT * EXCLUDE (oil_change) FROM {DAILY_OIL_PRICES}"

OIL_CHANGE_ENRICH = f"""
SELECT id, date, store_nbr, family, oil_price, oil_change
FROM sales_history LEFT JOIN {DAILY_OIL_PRICES} USING (date)
"""

STORE_HOLIDAY_CALENDAR = f"SELECT * FROM {STORE_HOLIDAYS}"

DISASTER_EFFECT_FEATURE = f"""
WITH listed AS (
    SELECT DISTINCT locale, locale_name, date FROM holiday_events
    WHERE NOT transferred AND type = 'Event' AND regexp_matches(description, '{DISASTER_PATTERN}')
),
onsets AS (
    SELECT * FROM listed AS day WHERE NOT EXISTS (
        FROM listed WHERE locale = day.locale AND locale_name IS NOT DISTINCT FROM day.locale_name
                      AND day.date - date BETWEEN 1 AND 21
    )
),
store_days AS (
    SELECT store_nbr, day.date AS listed_on, (
        SELECT max(date) FROM onsets
        WHERE locale = day.locale AND locale_name IS NOT DISTINCT FROM day.locale_name
          AND date <= day.date
    ) AS onset
    FROM listed AS day JOIN stores
      ON locale = 'National'
      OR (locale = 'Regional' AND locale_name = state)
      OR (locale = 'Local' AND locale_name = city)
)
SELECT panel.store_nbr, family, date, sales, min(date - onset)::INT AS days_since_disaster,
       coalesce(pow(0.5, days_since_disaster / 7), 0) AS disaster_effect
FROM {PANEL} AS panel
JOIN stores ON stores.store_nbr = panel.store_nbr
LEFT JOIN store_days
  ON store_days.store_nbr = panel.store_nbr AND date BETWEEN listed_on AND listed_on + 21
GROUP BY panel.store_nbr, family, date, sales
"""
