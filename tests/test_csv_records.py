"""Tests for CSV records that span lines and file splits, against Python's csv module. All file content is synthetic."""

import csv
import io
import random

import pandas as pd
import pytest

from gristwork.plans.ingest.files import csv_file_export, csv_file_ingest
from gristwork.sources import csv_records
from gristwork.sources.csv_records import CsvRecords
from gristwork.sources.dialect import Dialect
from gristwork.sources.tables import read_table

EDGE_CASE_FRAGMENTS = [
    "\n",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '"',
    '""',
    '",',
    ',"',
    ",",
    ";",
    "\\",
    " ",
    "é😀",
    "\0",
    "1,2,3\n",
    "text",
]


def generate_edge_case_rows(count, seed=0):
    rng = random.Random(seed)
    return [
        [
            str(i),
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 9)))
                for _ in "ab"
            ),
        ]
        for i in range(count)
    ]


def configure_split_size(session, split_bytes):
    session = session.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 5)
    return session


def collect_fields(records):
    rows = records.rows.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    return [records.names, *(row.fields for row in rows)]


@pytest.mark.parametrize(
    ("split_bytes", "separator", "ending"), [(61, ",", "\n"), (2000, ";", "\r\n")]
)
def test_reads_records_across_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes, separator, ending
):
    monkeypatch.setattr(csv_records, "CHUNK_BYTES", 700)
    rows = [
        ["id", "two\nlines", "b"],
        *generate_edge_case_rows(300),
        ["long", 'a "line"\n' * 600, "x" * 5000],
        *generate_edge_case_rows(9),
    ]
    with open(tmp_path / "file.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=separator, lineterminator=ending).writerows(rows)
    session = configure_split_size(spark, split_bytes)
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() >= 4
    assert (
        collect_fields(CsvRecords.read(session, str(tmp_path), Dialect(separator)))
        == rows
    )


def test_handles_unescaped_quotes_blank_lines_and_multiple_files(cramped, tmp_path):
    texts = [
        '\ufeffa,b\n5" disk,"x\n\n"\n\n"y"z",6"\n\r\n"p\nq","r\ns"',
        "a,b\n",
        'a,b\n"",""""\n',
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    expected = [
        row
        for text in texts
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if row
    ]
    assert collect_fields(CsvRecords.read(cramped, str(tmp_path))) == [
        ["a", "b"],
        *expected,
    ]


def test_read_table_preserves_rows_and_schema_with_multiline_field(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        'id,note,size,,size\n1,"two\nlines",2.5,,true\n2,NA\n'
    )
    df = read_table(spark, str(tmp_path), "notes")
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,note:string,size2:double,_c3:double,size4:boolean>"
    )
    assert sorted(df.collect()) == [
        (1, "two\nlines", 2.5, None, True),
        (2, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("texts", "problem"),
    [
        (['a,b\n1,2\n3,"open\n4,5\n'], "record 2 .* never closed"),
        (["a,b\n", "b,a\n"], "header"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, texts, problem):
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(ValueError, match=problem):
        CsvRecords.read(configure_split_size(spark, 5), str(tmp_path))


@pytest.mark.parametrize("count", [0, 200])
def test_export_round_trips_in_order(cramped, tmp_path, count):
    rows = [
        (int(key), a or None, b or None)
        for key, a, b in generate_edge_case_rows(count, seed=1)
    ]
    source_df = pd.DataFrame(rows[::-1], columns=["id", "a,", "b"]).astype(
        {"id": int, "a,": "string", "b": "string"}
    )
    source_df.to_parquet(tmp_path / "notes.parquet")
    path = (
        csv_file_export(cramped, str(tmp_path), "notes", str(tmp_path / "out"))
        .first()
        .path
    )
    with open(path, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["id", "a,", "b"],
            *([str(key), a or "", b or ""] for key, a, b in rows),
        ]
    ingested_df = csv_file_ingest(cramped, str(tmp_path / "out"), "notes")
    assert sorted(ingested_df.collect()) == [
        (*row, position) for position, row in enumerate(rows)
    ]
    with pytest.raises(FileExistsError):
        csv_file_export(cramped, str(tmp_path), "notes", str(tmp_path / "out"))
