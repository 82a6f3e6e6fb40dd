"""Check the output columns of each job against a brute-force reference implementation."""

import hashlib
from itertools import cycle, groupby

import numpy as np
import pandas as pd
import pytest

from gristwork.llm import jobs
from tests.llm.corpus import (
    expected_connected_components,
    get_test_data_dir,
    sort_rows,
    jaccard_similarity_matrix,
)


@pytest.fixture(scope="module")
def docs():
    return pd.read_parquet(f"{get_test_data_dir()}/documents.parquet").sort_values(
        "doc_id"
    )


@pytest.fixture(scope="module")
def vectors():
    embeddings_pdf = pd.read_parquet(
        f"{get_test_data_dir()}/embeddings.parquet"
    ).sort_values("vec_id")
    return pd.DataFrame(
        np.stack(embeddings_pdf.embedding).astype(float), embeddings_pdf.vec_id
    )


def test_embedding_neighbours(spark, vectors):
    result_df = jobs.embedding_neighbours(spark, get_test_data_dir())
    dot_products = vectors @ vectors.T
    recalls = []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    for query_id, neighbours in (
        result_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        assert list(neighbours["rank"]) == list(range(1, 21))
        assert list(neighbours.score) == pytest.approx(
            list(dot_products[query_id][neighbours.vec_id]), rel=1e-12
        )
        recalls.append(
            neighbours.vec_id.isin(
                dot_products[query_id].drop(query_id).nlargest(20).index
            ).mean()
        )
    assert (
        len(recalls) == np.count_nonzero(vectors.index % 20 == 0)
        and np.mean(recalls) >= 0.9
    )


def test_near_duplicate_embeddings(spark, vectors, tmp_path):
    matrix = np.vstack(
        [vectors, vectors[:40].to_numpy() + 0.33 * vectors[40:80].to_numpy()]
    )
    pd.DataFrame({"vec_id": range(len(matrix)), "embedding": list(matrix)}).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)
    result_df = jobs.near_duplicate_embeddings(spark, str(tmp_path))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and 0 < adjacency.sum() < 80
    )
    assert sort_rows(
        row[:3] for row in result_df.collect()
    ) == expected_connected_components(list(range(len(matrix))), adjacency)


def test_near_duplicate_documents(spark, docs):
    adjacency = (jaccard_similarity_matrix(docs.text) >= 0.8) & ~np.eye(
        len(docs), dtype=bool
    )
    actual = (
        jobs.near_duplicate_documents(spark, get_test_data_dir())
        .select("doc_id", "n_links", "class_id")
        .collect()
    )
    assert adjacency.any() and sort_rows(actual) == expected_connected_components(
        list(docs.doc_id), adjacency
    )


def test_source_mix(spark):
    docs = (
        pd.read_parquet(f"{get_test_data_dir('sf0.01')}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    word_counts = docs.text.map(lambda text: len(text.encode().split()))
    sizes = word_counts.groupby(docs.source).sum()
    weights = pd.Series(dict(zip(sizes.index, cycle([3, 1, 2]))))
    targets = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := (targets - 2 * sizes).clip(lower=0).sum()) > 1e-9:
        uncapped_weights = weights * (targets < 2 * sizes)
        targets = (
            targets.clip(upper=2 * sizes)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    assert weights[targets < 2 * sizes].nunique() > 1 and (targets == 2 * sizes).any()

    report = (
        jobs.source_mix(spark, get_test_data_dir("sf0.01"))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(report["size"]) == list(word_counts) and list(
        report.source_size
    ) == list(sizes[docs.source])
    assert (
        list(report.target) == pytest.approx(list(targets[docs.source]))
        and (report.taken <= 2 * word_counts).all()
    )
    assert (
        (report.taken.groupby(docs.source).sum() - targets).abs()
        <= word_counts.groupby(docs.source).max()
    ).all()


def test_repeated_passages(spark, docs):
    seen, expected = set(), []
    for doc_id, data in zip(docs.doc_id, docs.text.str.encode("utf-8")):
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - 99):
            removed_mask[offset : offset + 100] |= data[offset : offset + 100] in seen
            seen.add(data[offset : offset + 100])
        kept_sha256 = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~removed_mask]
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                removed_mask.sum(),
                sum(is_removed for is_removed, _ in groupby(removed_mask)),
                kept_sha256,
            )
        )
    result_df = jobs.repeated_passages(spark, get_test_data_dir())
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted(result_df.collect()) == expected and any(row[3] for row in expected)
