"""Check that a search task holds only one shard and one query batch in memory, regardless of the query count."""

import math
import weakref

import pyarrow as pa

from gristwork.operators.joins import SALT_COLUMN
from gristwork.operators.neighbours import EUCLIDEAN, join, nearest_neighbours
from gristwork.runtime import BROADCAST_BYTES_KEY


def test_shard_processes_queries_one_batch_at_a_time(spark, monkeypatch):
    session = spark.newSession()
    original_search = join._ArrowSearcher._search
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")

    def search_with_size_check(searcher, query_batch, needs):
        if len(query_batch) > 64:
            raise MemoryError(f"{len(query_batch)} questions at once")
        return original_search(searcher, query_batch, needs)

    monkeypatch.setattr(join._ArrowSearcher, "_search", search_with_size_check)
    pool_df = session.range(300).selectExpr(
        "id", "0 AS label", "array(10D * id) AS vector"
    )
    queries_df = session.range(3000).selectExpr("id", "array(id - 4.5D) AS vector")
    result = (
        nearest_neighbours(queries_df, pool_df, 1)
        .selectExpr("id", "neighbours[0].id")
        .collect()
    )
    assert sorted(map(tuple, result)) == [(i, i // 10) for i in range(3000)]


def test_broadcast_pool_is_searched_without_copying(spark, monkeypatch):
    original_indexed = join._ArrowSearcher._indexed

    def index_with_copy_check(searcher):
        if searcher.vectors.flags.owndata:
            raise MemoryError("The task has copied the pool")
        return original_indexed(searcher)

    monkeypatch.setattr(join._ArrowSearcher, "_indexed", index_with_copy_check)
    pool_df = spark.range(300).selectExpr(
        "299 - id AS id", "0 AS label", "array(10D * (id div 2)) AS vector"
    )
    queries_df = spark.range(150).selectExpr("id", "array(10D * id) AS vector")
    result = (
        nearest_neighbours(queries_df, pool_df, 1)
        .selectExpr("id", "neighbours[0].id")
        .collect()
    )
    assert sorted(map(tuple, result)) == [(i, 298 - 2 * i) for i in range(150)]


def test_worker_releases_memory_after_each_shard(monkeypatch):
    live_searchers = weakref.WeakSet()
    live_counts = []
    original_init = join._ArrowSearcher.__init__

    def init_with_tracking(searcher, *args):
        live_searchers.add(searcher)
        original_init(searcher, *args)

    monkeypatch.setattr(join._ArrowSearcher, "__init__", init_with_tracking)
    monkeypatch.setattr(
        join, "release_memory", lambda: live_counts.append(len(live_searchers))
    )
    common_fields = {
        SALT_COLUMN: 0,
        "label": 0,
        "needs": [0],
        "probes": 1,
        "radii": [math.inf],
    }
    rows = [
        {
            "shard": shard,
            "is_question": i == 2,
            "id": 10 * shard + i,
            "vector": [float(i)],
            **common_fields,
        }
        for shard in range(2)
        for i in range(3)
    ]
    columns = ["vector", "needs", "probes", "radii"], ["id", "label", "vector"]
    result_batches = join._answers(
        iter([pa.RecordBatch.from_pylist(rows)]), *columns, (1, [EUCLIDEAN], None)
    )
    assert [batch["found"].to_pylist()[0][0][0]["id"] for batch in result_batches] == [
        1,
        11,
    ]
    assert live_counts == [0, 0]
