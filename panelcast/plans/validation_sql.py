"""DuckDB SQL equivalents of the validation jobs."""

from panelcast.plans.common_sql import (
    CAPPED_SALES,
    FEATURED_PANEL,
    IS_KNOWN_STORE,
    PANEL,
)

ROWS_WITH_FOLDS = f"""(
    SELECT *, CASE WHEN row_no >= n - n // 4 THEN 2
                   WHEN row_no >= n - 2 * (n // 4) THEN 1
                   WHEN row_no >= n - 3 * (n // 4) THEN 0 END AS test_fold
    FROM (
        SELECT *, {CAPPED_SALES} AS label, count(*) OVER () AS n,
               row_number() OVER (ORDER BY date, store_nbr, family) - 1 AS row_no
        FROM {FEATURED_PANEL} WHERE date > DATE '2013-01-28' AND {IS_KNOWN_STORE}
    )
)"""

FOLDS_BY_ROW = (
    f"SELECT store_nbr, family, date, row_no, test_fold FROM {ROWS_WITH_FOLDS}"
)

FOLDS_BY_DATE = f"""
WITH days AS (
    SELECT date, count(*) AS size, row_number() OVER (ORDER BY date) - 1 AS day_no,
           count(*) OVER () AS n
    FROM {ROWS_WITH_FOLDS} GROUP BY date
),
roles AS (
    SELECT *, day_no < n - (3 - fold) * (n // 4) AS trains,
           NOT trains AND day_no < n - (2 - fold) * (n // 4) AS tests
    FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM days) WHERE n >= 4
)
SELECT fold, min(date) FILTER (trains) AS train_start, max(date) FILTER (trains) AS train_end,
       min(date) FILTER (tests) AS test_start, max(date) FILTER (tests) AS test_end,
       sum(size) FILTER (trains)::BIGINT AS train_rows,
       sum(size) FILTER (tests)::BIGINT AS test_rows
FROM roles GROUP BY fold
"""

BASELINE_CV_SCORES = f"""
WITH seen AS (
    SELECT *, if(test_fold = fold, NULL, label) AS train_label
    FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM {ROWS_WITH_FOLDS})
    WHERE coalesce(test_fold, -1) <= fold
),
tested AS (
    SELECT *, avg(train_label) OVER (PARTITION BY fold) AS train_mean,
           avg(train_label) OVER (PARTITION BY fold, store_nbr, family) AS series_mean
    FROM seen QUALIFY test_fold = fold
),
guesses AS (
    SELECT fold, label, train_mean,
           unnest(['train_mean', 'series_mean', 'last_value']) AS baseline,
           unnest([train_mean, series_mean, lagged_sales_1]) AS guess
    FROM tested
),
scores AS (
    SELECT baseline, fold, count(*) AS test_rows,
           avg((coalesce(guess, train_mean) - label) ^ 2) AS mse
    FROM guesses GROUP BY ALL
)
SELECT *, avg(mse) OVER (PARTITION BY baseline) AS cv_mse, sqrt(cv_mse) AS cv_rmse FROM scores
"""

BACKTEST_ERRORS = f"""(
    SELECT store_nbr, family, (later.date - cutoff.date)::INT AS horizon_day,
           cutoff.sales - later.sales AS last_value,
           rolling_mean_14_days - later.sales AS mean_14,
           rolling_mean_28_days - later.sales AS mean_28
    FROM {FEATURED_PANEL} AS cutoff JOIN {PANEL} AS later USING (store_nbr, family)
    WHERE cutoff.date > DATE '2013-01-28' AND cutoff.date <= DATE '2017-07-30'
      AND (DATE '2017-07-30' - cutoff.date) % 16 = 0
      AND later.date - cutoff.date BETWEEN 1 AND 16
)"""

BASELINE_BACKTEST = f"""
SELECT method, horizon_day, count(*) AS pairs, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae,
       avg(miss) AS bias
FROM {BACKTEST_ERRORS} UNPIVOT (miss FOR method IN (last_value, mean_14, mean_28))
GROUP BY ALL
"""

BEST_BASELINE_PER_SERIES = f"""
WITH scores AS (
    SELECT store_nbr, family, count(*) AS pairs, avg(last_value ^ 2) AS mse_last_value,
           avg(mean_14 ^ 2) AS mse_mean_14, avg(mean_28 ^ 2) AS mse_mean_28
    FROM {BACKTEST_ERRORS} WHERE last_value + mean_14 + mean_28 IS NOT NULL GROUP BY ALL
)
SELECT *, CASE
    WHEN mse_last_value <= least(mse_mean_14, mse_mean_28) * (1 + 1e-9) THEN 'last_value'
    WHEN mse_mean_14 <= mse_mean_28 * (1 + 1e-9) THEN 'mean_14'
    ELSE 'mean_28' END AS best_method
FROM scores
"""
