"""Training data preparation for MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gristwork.runtime import ROWS_PER_TASK, materialize

# MLlib sends model-sized statistics from every partition on every iteration, so tiny partitions only add overhead.
# Partition size therefore grows by this many rows with each additional partition, up to ROWS_PER_TASK.
PARTITION_STEP_ROWS = 4_000


def build_training_set(points_df: DataFrame) -> DataFrame:
    """Return ``label`` and ``features``, partitioned and sorted by id so seeded fits are reproducible on any cluster."""
    row_count, max_label, num_features = points_df.selectExpr(
        "count(*)", "max(label)", "max(size(vector))"
    ).first()
    if not row_count:
        raise ValueError("There are no train rows to fit on")
    # Declare the class and feature counts in the metadata so that each fit skips the scans to infer them.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(max_label + 1, 2)}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    features = array_to_vector("vector").alias(
        "features", metadata={"ml_attr": {"num_attrs": num_features}}
    )
    return materialize(_repartition_by_id(points_df, row_count).select(label, features))


def _repartition_by_id(points_df: DataFrame, row_count: int) -> DataFrame:
    num_partitions = math.ceil(
        max(math.sqrt(row_count / PARTITION_STEP_ROWS), row_count / ROWS_PER_TASK)
    )
    return points_df.repartition(num_partitions, "id").sortWithinPartitions("id")


def slice_features(train_df: DataFrame, feature_indices: Sequence[int]) -> DataFrame:
    """Select the features at ``feature_indices`` from the output of ``build_training_set``."""
    sliced_df = VectorSlicer(
        inputCol="features", outputCol="kept", indices=list(feature_indices)
    ).transform(train_df)
    return sliced_df.selectExpr("label", "kept AS features")
