"""Tests for reading and writing tables. The inline CSV data is synthetic."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from gristwork.cli import main
from gristwork.runtime import create_local_table, get_checkpoint_dir
from gristwork.sources.csv_lines import parse_lines, read_headers, read_lines
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import (
    CSV_DECIMAL_MARK,
    CSV_SEPARATOR,
    read_csv,
    read_train_test,
    read_table,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("name", ["flights", "accidents", "traffic_counts"])
def test_csv_export_matches_parquet_table(spark, data_dir, tmp_path, name):
    pd.read_parquet(f"{data_dir}/{name}.parquet").to_csv(
        tmp_path / f"{name}.csv", index=False
    )
    parquet_df = read_table(spark, data_dir, name).replace("", None)
    csv_df = read_table(spark, str(tmp_path), name)
    assert csv_df.dtypes == parquet_df.dtypes
    assert_same_rows(csv_df.toArrow().to_pylist(), parquet_df.toArrow().to_pylist())


def test_csv_types_are_inferred_and_rows_are_numbered(spark, tmp_path):
    (tmp_path / "accidents.csv").write_text(
        "num_units,a.b,share,flag,note\n2.0,1,.5,True,NA\ntwo,NULL,2,false,x\n"
    )
    df = read_table(spark, str(tmp_path), "accidents")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert df.collect() == [
        (0, 2, 1, 0.5, True, None),
        (1, None, None, 2.0, False, "x"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text('name,size\n"a, ""b""",1\n\nc,big\n')
    (tmp_path / "two.csv").write_text(
        "size,extra,name\n" + "".join(f"{size},x,d\n" for size in range(2, 40))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    lines_df = read_lines(session, str(tmp_path))
    column_types = {"name": "string", "size": "bigint"}
    parsed_df = parse_lines(
        lines_df, read_headers(lines_df, column_types), column_types
    ).orderBy("file_name", "line_no")
    expected = [
        (2, "ok", 'a, "b"', 1),
        (4, "bad_number", None, None),
        *((size, "ok", "d", size) for size in range(2, 40)),
    ]
    assert parsed_df.select("line_no", "status", "name", "size").collect() == expected


def test_overwriting_an_output_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    outputs = Outputs(spark, str(tmp_path))
    for value in ("old", ' new "one" '):
        outputs.write_csv(
            "table", create_local_table(spark, [{"x": value}], "x string")
        )
    assert read_csv(spark, outputs.path("table")).collect() == [(' new "one" ',)]
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(ValueError, match="plain output name"):
        outputs.path("..")


def test_stored_test_set_is_aligned_to_train_schema(spark, tmp_path):
    (tmp_path / "train").write_text("id,a,b,y\n1,0.5,2,0\n")
    (tmp_path / "test").write_text("id,extra,a,y\n2,9,1,1\n")
    split = read_train_test(spark, str(tmp_path))
    assert split.features == ["a", "b"] and split.test.collect() == [(2, 1.0, 0, 1)]


def test_csv_separator_and_decimal_mark_are_configurable(spark, tmp_path):
    (tmp_path / "accidents.csv").write_text(
        "crash_id;num_units;injuries_total;share;damage\n7;2,0;1,5;-,25;1,5 m.\n"
    )
    session = spark.newSession()
    session.conf.set(CSV_SEPARATOR, ";")
    session.conf.set(CSV_DECIMAL_MARK, ",")
    assert read_table(session, str(tmp_path), "accidents").collect() == [
        (7, 2, 1.5, -0.25, "1,5 m.")
    ]


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cli_rejects_unknown_dataset(spark, data_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["baseline_leaderboard", "--data-dir", data_dir, "--data-set", "trains"])
    assert "Unknown data set 'trains'" in capsys.readouterr().err


def test_cli_rejects_same_input_and_output_dir(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["choose_scaling", "--data-dir", str(tmp_path), "--out-dir", f"{tmp_path}/"]
        )
    assert "must differ" in capsys.readouterr().err
