"""Preprocessing steps and classifiers as ``pyspark.ml`` stages that can be fitted, saved and loaded as one pipeline."""
