"""Test data helpers for the corpus operators. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row key draw size copies fingerprint node id spans term host path verdict rank score shard a.b".split()
SYLLABLES = "ka lo mi ne su ra ti vo pe du ba xi".split()


def get_test_data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def words(seed: object, num_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(words(seed, num_words, syllables))


def plain_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names could collide with those the operators use."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    return table(
        spark,
        rows,
        ", ".join(
            ["doc_id long", "text string", *(f"{name} string" for name in extra_cols)]
        ),
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    converted_rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return table(spark, converted_rows, "vec_id long, embedding array<double>")


def make_invalid_vectors(dimension: int) -> list[list | None]:
    padding = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def jaccard_similarity_matrix(
    texts: Iterable[str | None], shingle_size: int = 5
) -> np.ndarray:
    token_lists = [(text or "").lower().encode().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        }
        - {()}
        for tokens in token_lists
    ]
    return np.array(
        [
            [len(left & right) / max(len(left | right), 1) for right in shingle_sets]
            for left in shingle_sets
        ]
    )


def expected_connected_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[tuple]:
    """Return each row's id, degree and smallest reachable id, given an adjacency matrix without self-loops."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        next_reachable := reachable.astype(float) @ reachable > 0, reachable
    ):
        reachable = next_reachable
    component_ids = [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
    return sort_rows(zip(ids, adjacency.sum(axis=1).tolist(), component_ids))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
