"""Profiling, transforming and forecasting many time series at once."""
