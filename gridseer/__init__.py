"""Hourly forecasts for grid cells on Spark: history features, cross-validated regressors and their logs."""

__version__ = "0.1.0"
