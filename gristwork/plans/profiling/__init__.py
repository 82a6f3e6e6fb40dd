"""Data profiling reports for the flight and accident tables before preprocessing."""
