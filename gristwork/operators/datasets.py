"""The train/test split that is passed between preprocessing steps and used to fit models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gristwork.functions.sql import quoted
from gristwork.operators.arrays import assemble_vector
from gristwork.operators.columns import (
    align_columns,
    move_column_to_end,
    require_columns,
    union_by_name,
)
from gristwork.runtime import map_concurrently, store

TRAIN, TEST = "train", "test"
SPLIT_COLUMN = "split_name"


def to_labelled_points(
    df: DataFrame, key: str, features: Sequence[str], target: str, *extra_columns: str
) -> DataFrame:
    """Select each row's ``id``, integer ``label`` and feature ``vector``, plus any ``extra_columns``."""
    label = col(quoted(target)).cast("long").alias("label")
    return df.select(
        col(quoted(key)).alias("id"),
        label,
        assemble_vector(features).alias("vector"),
        *extra_columns,
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """Train and test DataFrames with the same columns: a unique integer ``key``, the features, and the ``target`` last."""

    train: DataFrame
    test: DataFrame
    key: str
    target: str

    @classmethod
    def of(
        cls, train: DataFrame, test: DataFrame, key: str, target: str
    ) -> TrainTestSplit:
        """Create a split from two DataFrames, aligning the test columns to the train columns."""
        require_columns(train, [key, target])
        train = move_column_to_end(train, target)
        return cls(train, align_columns(test, train), key, target)

    @classmethod
    def from_split(cls, df: DataFrame, key: str, target: str) -> TrainTestSplit:
        """Split one DataFrame on its ``split_name`` column."""
        return cls.of(
            *(
                df.where(f"{SPLIT_COLUMN} = '{name}'").drop(SPLIT_COLUMN)
                for name in (TRAIN, TEST)
            ),
            key,
            target,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session shared by both DataFrames."""
        return self.train.sparkSession

    @property
    def features(self) -> list[str]:
        """All columns except the key and the target, in schema order."""
        return [
            name for name in self.train.columns if name not in (self.key, self.target)
        ]

    @property
    def sides(self) -> dict[str, DataFrame]:
        """The train and test DataFrames, keyed by split name."""
        return {TRAIN: self.train, TEST: self.test}

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> TrainTestSplit:
        """Apply a transformation, usually fitted on train, to both splits."""
        return replace(self, train=transform(self.train), test=transform(self.test))

    def with_train(self, train: DataFrame) -> TrainTestSplit:
        """Return a copy with train replaced and test unchanged."""
        return replace(self, train=train)

    def keep(self, features: Iterable[str]) -> TrainTestSplit:
        """Keep only the given features in both splits."""
        dropped = set(self.features) - set(features)
        return self.map(lambda df: df.drop(*dropped))

    def materialized(self) -> TrainTestSplit:
        """Materialise both splits so that later passes do not recompute them."""
        train, test = map_concurrently(self.spark, store, self.sides.values())
        return replace(self, train=train, test=test)

    def stacked(self) -> DataFrame:
        """Union both splits into one DataFrame, with a ``split_name`` column after the key."""
        non_key_columns = [
            quoted(name) for name in self.train.columns if name != self.key
        ]
        return union_by_name(
            df.selectExpr(
                quoted(self.key), f"'{name}' AS {SPLIT_COLUMN}", *non_key_columns
            )
            for name, df in self.sides.items()
        )

    def points(self, *splits: str) -> DataFrame:
        """Union the named splits as labelled points with ``id``, ``label``, ``vector`` and ``split_name`` columns."""
        return union_by_name(
            to_labelled_points(
                self.sides[name], self.key, self.features, self.target
            ).withColumn(SPLIT_COLUMN, lit(name))
            for name in splits
        )

    def write(self, writer: Callable[[str, DataFrame], object]) -> None:
        """Write both splits concurrently, each under its split name."""
        map_concurrently(self.spark, lambda item: writer(*item), self.sides.items())
