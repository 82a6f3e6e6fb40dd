"""Check that merging per-shard results scales by adding tasks, so task size stays bounded as queries grow."""

from pyspark.sql.functions import spark_partition_id

from gristwork.operators.neighbours import join, nearest_neighbours
from gristwork.runtime import materialize


def test_queries_per_merge_task_are_bounded(cramped, monkeypatch):
    original_merge = join._CellSearch._after_visits
    partition_sizes = []

    def merge_and_record_sizes(*args):
        merged_df = materialize(original_merge(*args))
        partition_sizes.extend(
            row_count
            for _, row_count in merged_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return merged_df

    monkeypatch.setattr(join, "QUERIES_PER_TASK", 50)
    monkeypatch.setattr(join._CellSearch, "_after_visits", merge_and_record_sizes)
    pool_df = cramped.range(120).selectExpr(
        "id", "0 AS label", "array(double(id)) AS vector"
    )
    queries_df = cramped.range(600).selectExpr("id", "array(-double(id)) AS vector")
    result = (
        nearest_neighbours(queries_df, pool_df, 90).select("neighbours.id").collect()
    )
    assert [row.id for row in result] == [list(range(90))] * 600
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 100
