"""Validate and prepare embeddings for similarity searches and joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    greatest,
    isnull,
    lit,
    size,
    struct,
    when,
)

from gristwork.runtime import collect_bounded

MAX_DISTINCT_DIMENSIONS = 1000


def split_by_dimension(embeddings: DataFrame) -> list[DataFrame]:
    """Split the rows into one DataFrame per dimension with at least two valid vectors. Other rows go in the first."""
    vector, is_valid = _parse_embedding(embeddings)
    dimension_counts_df = (
        embeddings.where(is_valid).groupBy(size(vector)).count().where("count > 1")
    )
    dimensions = sorted(
        dimension
        for dimension, _ in collect_bounded(
            dimension_counts_df, MAX_DISTINCT_DIMENSIONS, "lengths of vectors"
        )
    )
    split_key = coalesce(when(size(vector).isin(dimensions[1:]), size(vector)), lit(0))
    return [
        embeddings.where(split_key == dimension) for dimension in (0, *dimensions[1:])
    ]


def validate_vectors(embeddings: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each ``vec_id`` with its ``vector`` (null if invalid), the number of valid rows, and their dimension.

    A vector is valid if it is finite, non-zero and has the most common dimension among such vectors. Ties between
    dimensions go to the largest.
    """
    vector, is_finite_nonzero = _parse_embedding(embeddings)
    dimension_counts_df = (
        embeddings.where(is_finite_nonzero)
        .groupBy(size(vector).alias("dimension"))
        .count()
    )
    num_valid, dimension = dimension_counts_df.agg(
        F.max(struct("count", "dimension"))
    ).first()[0] or (0, 1)
    valid_vector = when(is_finite_nonzero & (size(vector) == dimension), vector)
    return (
        embeddings.select(col("vec_id").cast("long"), valid_vector.alias("vector")),
        num_valid,
        dimension,
    )


def _parse_embedding(embeddings: DataFrame) -> tuple[Column, Column]:
    """Return the embedding as a floating-point array, and a predicate that checks it is finite and non-zero."""
    vector = col("embedding")
    if dict(embeddings.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return vector, (max_abs > 0) & (max_abs < float("inf")) & ~exists(vector, isnull)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, in double precision and without overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
