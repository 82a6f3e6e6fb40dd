"""High-dimensional sparse feature vectors, stored as ascending ``indices`` and their ``values``.

Rows store only their active features; only the model is dense.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gristwork.functions.sql import literal, quoted
from gristwork.operators.arrays import MAX_MODEL_BYTES, assemble_vector
from gristwork.operators.one_hot import OneHotEncoding
from gristwork.runtime import create_local_table

# A binary classifier stores four doubles per feature, and every task holds a copy of the model.
MAX_WIDTH = MAX_MODEL_BYTES // 32


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature layout: the one-hot encoded categories in ``flags``, then the numeric columns in ``numbers``."""

    flags: OneHotEncoding
    numbers: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str] = (),
    ) -> SparseFeatures:
        """Fit the encoding without dropping or merging categories. Raise ValueError above ``MAX_WIDTH`` features."""
        features = cls(OneHotEncoding.fit(df, categorical_cols), numeric_cols)
        if features.width > MAX_WIDTH:
            raise ValueError(
                f"{features.width} features are more than the {MAX_WIDTH} that a model can hold"
            )
        return features

    @property
    def width(self) -> int:
        """The total number of features."""
        return self.flags.width + len(self.numbers)

    def points(self, df: DataFrame, id_col: str, label_col: str) -> DataFrame:
        """Encode rows as ``id``, ``label``, ``indices`` and ``values``. Null or unseen categories set no feature."""
        encoded_df = self.flags.transform(df).withColumn(
            "_numbers", assemble_vector(self.numbers)
        )
        return encoded_df.selectExpr(
            f"{quoted(id_col)} AS id",
            f"bigint({quoted(label_col)}) AS label",
            f"CAST(hot_indices || {literal(range(self.flags.width, self.width))} AS array<int>) AS indices",
            "array_repeat(1D, size(hot_indices)) || _numbers AS values",
        )

    def legend(self) -> DataFrame:
        """Map each feature index (``place``) to its ``column_name`` and, for one-hot features, its ``category``."""
        one_hot_df = self.flags.legend().withColumnRenamed("hot_index", "place")
        numeric_rows = (
            {"column_name": name, "place": index}
            for index, name in enumerate(self.numbers, self.flags.width)
        )
        schema = "column_name string, category string, place bigint"
        return one_hot_df.union(
            create_local_table(one_hot_df.sparkSession, numeric_rows, schema)
        )
