"""DuckDB SQL equivalent of the baseline forecast file, which needs no trained model."""

from panelcast.plans.forecasting_sql import RECURSIVE_MEAN_FORECAST

FORECAST_CSV_SINK = f"""
SELECT id, prediction AS sales
FROM forecast_requests LEFT JOIN ({RECURSIVE_MEAN_FORECAST}) USING (store_nbr, family, date)
"""
