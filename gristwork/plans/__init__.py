"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame. Jobs that write
outputs also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Jobs that can be expressed in plain SQL have a DuckDB reference query of the same name alongside them. The tests
compare the two results.
"""
