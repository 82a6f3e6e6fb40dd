"""Profiling and preprocessing of the vehicle count time series for each road sensor."""
