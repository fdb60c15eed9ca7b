"""DuckDB subqueries shared by the jobs' reference queries, assuming the default settings.

The reference queries define each job's expected output, favoring clarity over scalability.
"""

HISTORY = (
    "(SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM sales_history)"
)

UPDATES = (
    "(SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM sales_updates)"
)

HAS_SERIES_KEY = "store_nbr IS NOT NULL AND family IS NOT NULL"

IS_KNOWN_STORE = "store_nbr IN (SELECT store_nbr FROM stores)"

CAPPED_SALES = "CASE WHEN sales < 10000 THEN sales ELSE 10000 END"

SERIES_WINDOW = "PARTITION BY store_nbr, family ORDER BY date"

TIME_FEATURE_NAMES = (
    "lagged_sales_1, lagged_sales_2, rolling_mean_14_days, rolling_mean_28_days"
)

PANEL = f"""(
    SELECT * FROM {HISTORY} WHERE {HAS_SERIES_KEY}
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY id DESC) = 1
)"""

LATEST_REPORTS = f"""(
    SELECT * FROM {UPDATES} WHERE {HAS_SERIES_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY store_nbr, family, date ORDER BY reported_at DESC, id DESC
    ) = 1
)"""

TIME_FEATURE_COLUMNS = f"""
    lag(sales, 1) OVER ({SERIES_WINDOW}) AS lagged_sales_1,
    lag(sales, 2) OVER ({SERIES_WINDOW}) AS lagged_sales_2,
    CASE WHEN count(sales) OVER ({SERIES_WINDOW} ROWS 13 PRECEDING) = 14
         THEN avg(sales) OVER ({SERIES_WINDOW} ROWS 13 PRECEDING) END AS rolling_mean_14_days,
    CASE WHEN count(sales) OVER ({SERIES_WINDOW} ROWS 27 PRECEDING) = 28
         THEN avg(sales) OVER ({SERIES_WINDOW} ROWS 27 PRECEDING) END AS rolling_mean_28_days
"""

FEATURED_PANEL = f"(SELECT *, {TIME_FEATURE_COLUMNS} FROM {PANEL})"

CALENDAR_PARTS = """
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    (isodow(date) - 1)::INT AS day_of_week, (isodow(date) >= 6)::INT AS is_weekend
"""

STORE_HOLIDAYS = """(
    SELECT store_nbr, date,
           bool_or(locale = 'National') AS is_national,
           bool_or(locale = 'Regional') AS is_regional,
           bool_or(locale = 'Local') AS is_local
    FROM stores JOIN holiday_events
      ON locale = 'National'
      OR (locale = 'Regional' AND locale_name = state)
      OR (locale = 'Local' AND locale_name = city)
    WHERE NOT transferred
    GROUP BY store_nbr, date
)"""

DAILY_OIL_PRICES = """(
    WITH days AS (SELECT DATE '2013-01-01' + i::INT AS date FROM range(1704) AS t(i)),
    quotes AS (
        SELECT * FROM oil_quotes
        WHERE NOT isnan(barrel_price) AND quote_day BETWEEN DATE '2013-01-01' AND DATE '2017-08-31'
    ),
    neighbours AS (
        SELECT date,
            (SELECT barrel_price FROM quotes WHERE quote_day = date) AS quoted_price,
            (SELECT arg_max(barrel_price, quote_day) FROM quotes WHERE quote_day <= date)
                AS forward_fill,
            (SELECT arg_min(barrel_price, quote_day) FROM quotes WHERE quote_day >= date)
                AS backward_fill
        FROM days
    ),
    filled AS (
        SELECT *, (forward_fill + backward_fill) / 2 AS midpoint_fill,
               coalesce(midpoint_fill, forward_fill, backward_fill) AS oil_price
        FROM neighbours
    )
    SELECT *, oil_price - lag(oil_price) OVER (ORDER BY date) AS oil_change FROM filled
)"""

JOIN_STORES_AND_HOLIDAYS = f"""
    JOIN stores USING (store_nbr) LEFT JOIN {STORE_HOLIDAYS} USING (store_nbr, date)
"""

JOIN_ALL_LOOKUPS = (
    f"{JOIN_STORES_AND_HOLIDAYS} LEFT JOIN {DAILY_OIL_PRICES} USING (date)"
)

IS_HOLIDAY = "(is_national IS NOT NULL)"

ENRICHED_COLUMNS = f"segment, {CALENDAR_PARTS}, {IS_HOLIDAY} AS is_holiday, oil_price"

VOCABULARY = """(
    WITH located AS (SELECT * FROM sales_history JOIN stores USING (store_nbr)),
    seen AS (
        SELECT 0 AS column_no, 'family' AS column_name, family AS value FROM located
        UNION SELECT 1, 'city', city FROM located
        UNION SELECT 2, 'state', state FROM located
        UNION SELECT 3, 'type', type FROM located
    )
    SELECT *, value = min(value) OVER (PARTITION BY column_name) AS dropped
    FROM seen WHERE value IS NOT NULL
)"""

INDICATOR_NAMES = (
    f"(SELECT list(column_name || '_' || value) FROM {VOCABULARY} WHERE NOT dropped)"
)

# Requires INDICATOR_NAMES to be selected as the known_names column.
INDICATORS = """list_filter(
    ['family_' || family, 'city_' || city, 'state_' || state, 'type_' || type],
    lambda name: list_contains(known_names, name)
) AS indicators"""
