"""Tests for distributing the queries of hot shards across tasks."""

from gristwork.operators.neighbours import join, nearest_neighbours


def test_each_task_processes_at_most_one_query_block(cramped, monkeypatch):
    original_answers = join._answers
    original_runs = join._runs

    def search_with_block_check(batches, *args):
        batches = list(batches)
        if len({tuple(block) for block, _, _ in original_runs(batches)}) > 1:
            raise RuntimeError("Several blocks in one task")
        return original_answers(batches, *args)

    monkeypatch.setattr(join, "_answers", search_with_block_check)
    pool_df = cramped.range(200).selectExpr(
        "id", "0 AS label", "array(10D * id) AS vector"
    )
    queries_df = cramped.range(900).selectExpr("id", "array(id - 4.5D) AS vector")
    result = (
        nearest_neighbours(queries_df, pool_df, 1)
        .selectExpr("id", "neighbours[0].id")
        .collect()
    )
    assert sorted(map(tuple, result)) == [(i, i // 10) for i in range(900)]
