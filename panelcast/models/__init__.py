"""Training data, time-series validation, fitted models and forecasting strategies."""
