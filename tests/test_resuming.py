"""Tests that restarted streams and pipelines produce the same results as an uninterrupted run."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, expr, lit

from gristwork.catalog import JOBS, load_equivalent_sql
from gristwork.operators import joins
from gristwork.runtime import create_local_table
from gristwork.streaming import upserts
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_restarted_stream_matches_batch_sql(
    spark, data_dir, tmp_path, monkeypatch, name
):
    source = "flight_requests" if "request" in name else "traffic_counts"
    rows = pq.read_table(f"{data_dir}/{source}.parquet")
    input_dir = tmp_path / f"{source}.parquet"
    input_dir.mkdir()
    for static_table in ("flights", "code_maps"):
        shutil.copy(Path(data_dir) / f"{static_table}.parquet", tmp_path)
    original_upsert = upserts.UpsertTable.upsert

    def upsert_and_fail(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    def run_job():
        return JOBS[name](spark, str(tmp_path), str(tmp_path / "out"))

    pq.write_table(rows.slice(0, len(rows) // 2), input_dir / "first.parquet")
    run_job()
    pq.write_table(rows.slice(len(rows) // 2), input_dir / "second.parquet")
    # Truncate the training data: the restarted stream must reuse the saved model rather than refit it.
    pq.write_table(
        pq.read_table(tmp_path / "flights.parquet").slice(0, 10),
        tmp_path / "flights.parquet",
    )
    if source == "traffic_counts":
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(upserts.UpsertTable, "upsert", upsert_and_fail)
            run_job()
    assert_same_rows(
        run_job().toArrow().to_pylist(),
        run_sql(load_equivalent_sql(JOBS[name]), data_dir),
    )


def test_skewed_tail_number_is_salted_when_lookup_is_not_broadcast(
    cramped, data_dir, tmp_path, monkeypatch
):
    for static_table in ("flights", "code_maps"):
        shutil.copy(Path(data_dir) / f"{static_table}.parquet", tmp_path)
    requests_df = cramped.read.parquet(
        f"{data_dir}/flight_requests.parquet"
    ).dropDuplicates(["request_id"])
    requests_df = requests_df.withColumn(
        "copy", explode(lit(list(range(9))))
    ).withColumns(
        {
            "request_id": expr("9 * request_id + copy"),
            "tail_number": expr("IF(copy < 3, 'UNKNOWN', tail_number)"),
        }
    )
    requests_df.drop("copy").write.parquet(str(tmp_path / "flight_requests.parquet"))
    original_salt_hot_keys = joins.salt_hot_keys
    salt_counts = []

    def salt_and_record_counts(df, *args):
        salted_df, replicated_df = original_salt_hot_keys(df, *args)
        if "request_id" in df.columns:
            salt_counts.extend(
                salted_df.where("endswith(_entry, '=UNKNOWN')")
                .groupBy(joins.SALT_COLUMN)
                .count()
                .collect()
            )
        return salted_df, replicated_df

    monkeypatch.setattr(joins, "salt_hot_keys", salt_and_record_counts)
    job = JOBS["stream_request_encode"]
    assert_same_rows(
        job(cramped, str(tmp_path)).toArrow().to_pylist(),
        run_sql(load_equivalent_sql(job), str(tmp_path)),
    )
    bucket_sizes = [row["count"] for row in salt_counts]
    assert sum(bucket_sizes) >= requests_df.count() / 3 > 3 * max(bucket_sizes)


def test_merge_reads_only_affected_buckets(spark, tmp_path):
    table = upserts.UpsertTable(
        str(tmp_path), ["week", "day"], "week int, day int, value int", bucket_by="week"
    )
    table.merge(
        spark.range(70).selectExpr(
            "int(id / 7) AS week", "int(id % 7) AS day", "0 AS value"
        ),
        0,
        ["week"],
    )
    for part_file in tmp_path.glob("batch=0/*/*.parquet"):
        if 3 not in pq.read_table(part_file)["week"].to_pylist():
            # Corrupt unaffected files so that the test fails if the merge reads them.
            part_file.write_text("not Parquet")
    affected_df = table.merge(
        create_local_table(spark, [{"week": 3, "day": 6, "value": 1}], table.schema),
        1,
        ["week"],
    )
    assert sorted(affected_df.collect()) == [(3, day, day // 6) for day in range(7)]


def test_upserts_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MERGE_FACTOR", 2)
    table = upserts.UpsertTable(str(tmp_path), ["key"], "key int, value int")
    expected = {}
    assert table.read(spark).collect() == []
    changes = [{1: 1, 2: 2, 9: 9}, {2: None}, {3: 3}, {1: 4}, {}, {3: 5}, {4: 6}]
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6):
        rows = (
            {"key": key, "value": value} for key, value in changes[batch_id].items()
        )
        table.upsert(create_local_table(spark, rows, table.schema), batch_id)
        expected |= changes[batch_id]
        assert sorted(table.read(spark).collect()) == sorted(expected.items())
    assert {path.split("/")[-2] for path in table.read(spark).inputFiles()} == {
        "batch=3",
        "batch=5",
        "batch=6",
    }
