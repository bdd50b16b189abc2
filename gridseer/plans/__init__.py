"""Batch jobs for feature engineering, training, forecasting and table maintenance."""
