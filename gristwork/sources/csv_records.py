"""Parallel reader and writer for CSV files with multiline quoted fields.

A task that starts in the middle of a file cannot know whether it starts inside quotes. It therefore parses its split
speculatively under both assumptions and stores the record boundaries as offsets into text chunks. A sequential pass
over the end states of the splits then determines which assumption was correct for each one (Ge et al. 2019). Only
records that span chunk boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristwork.functions.sql import quoted
from gristwork.operators.joins import LookupTable
from gristwork.runtime import ScratchTable, collect_bounded, create_local_table, store
from gristwork.sources.dialect import Dialect
from gristwork.sources.paths import exists, glob_paths, resolve_hadoop_path

CHUNK_BYTES = 1 << 20
# The driver collects one summary per split. At Spark's default split size of 128 MB, this allows for 500 TB.
MAX_SPLITS = 4_000_000
# A chunk's parse result under one assumption: the offsets of its record fragments, the number of records completed in
# the split before and after the chunk, and whether it starts (`resumes`) and ends (`is_open`) inside quotes.
_PARSE_RESULT_TYPE = "struct<starts array<int>, stops array<int>, before bigint, after bigint, resumes boolean, is_open boolean>"
_STATE_SCHEMA = "split string, assumption int, records bigint, earlier_rows bigint"
_CHUNK_SCHEMA = f"file string, start bigint, place bigint, text binary, readings array<{_PARSE_RESULT_TYPE}>"


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV data: the header's column ``names``, and ``rows`` with a 0-based ``position`` and ``fields`` array."""

    names: list[str]
    rows: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, dialect: Dialect = Dialect()
    ) -> CsvRecords:
        """Read files that share one header, in path order. Raise ``ValueError`` on an unterminated quote.

        Records end in LF or CRLF, and blank lines between them are skipped. A quote opens a quoted field only at the
        start of a field.
        """
        line = col("value")
        schema = StructType.fromDDL(_CHUNK_SCHEMA)
        lines_df = spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            line.cast("binary").alias("line"),
            line.isin("", "\r").alias("is_blank"),
            dialect.is_open(line).alias("opens"),
            dialect.is_open(concat(lit('"'), line)).alias("stays_open"),
        )
        arrow_schema = to_arrow_schema(schema)
        chunks_df = _resolve_quote_state(
            store(
                lines_df.mapInArrow(
                    lambda batches: _parse_chunks(batches, arrow_schema), schema
                )
            )
        )

        headers_df = (
            _assemble_records(chunks_df.where("first = 0"))
            .where("record_no = 0")
            .select(dialect.split(col("record")))
        )
        header_rows = collect_bounded(
            headers_df.distinct(), 1, f"distinct header in {path}"
        )
        data_df = _assemble_records(chunks_df).where("record_no > 0")
        position = col("earlier_rows") + col("record_no") - 1
        rows_df = data_df.select(
            position.alias("position"), dialect.split(col("record")).alias("fields")
        )
        return cls(header_rows[0][0] if header_rows else [], rows_df)


def has_multiline_records(spark: SparkSession, path: str, dialect: Dialect) -> bool:
    """Return whether any line ends inside quotes, meaning that a record spans multiple lines."""
    return not spark.read.text(path).where(dialect.is_open(col("value"))).isEmpty()


def write_csv_file(
    frame: DataFrame, path: str, order_by: Sequence[str], dialect: Dialect = Dialect()
) -> None:
    """Write ``frame`` to a single new CSV file with a header, sorted by ``order_by``. Nulls become empty fields.

    Tasks sort and format the rows into part files. A file can have only one writer, so the driver concatenates them.
    """
    spark = frame.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    header = spark.range(1).select(dialect.joined(map(lit, frame.columns))).first()[0]
    sorted_df = frame.orderBy(*map(quoted, order_by))
    records_df = sorted_df.select(
        dialect.joined(col(quoted(name)).cast("string") for name in frame.columns)
    )
    with ScratchTable(spark) as scratch:
        part_files = sorted(
            glob_paths(spark, f"{scratch.fill(records_df.write.text)}/part-*"),
            key=_get_part_sort_key,
        )
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            output_stream.write(f"{header}\n".encode())
            for part_fs, part_path in (
                resolve_hadoop_path(spark, part_file) for part_file in part_files
            ):
                with closing(part_fs.open(part_path)) as input_stream:
                    input_stream.transferTo(output_stream)


def _get_part_sort_key(path: str) -> tuple[int, str]:
    return int(path.rpartition("/")[2].split("-")[1]), path


def _parse_chunks(
    batches: Iterator[pa.RecordBatch], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group lines into chunks and parse each twice, assuming its split starts outside and then inside quotes."""
    runs = (run for batch in filter(len, batches) for run in _runs(batch))
    for (file, start), split_runs in groupby(
        runs, lambda run: (run["file"][0].as_py(), run["start"][0].as_py())
    ):
        parse_results = [{"after": 0, "is_open": is_open} for is_open in (False, True)]
        for chunk_index, run in enumerate(split_runs):
            parse_results = [
                _scan_record_boundaries(run, prev["is_open"], prev["after"])
                for prev in parse_results
            ]
            chunk = {
                "file": file,
                "start": start,
                "place": chunk_index,
                "text": b"\n".join(run["line"].to_pylist()),
            }
            yield pa.RecordBatch.from_pylist(
                [chunk | {"readings": parse_results}], arrow_schema
            )


def _runs(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice a batch into runs of consecutive lines from the same file split, each about ``CHUNK_BYTES`` in size."""
    chunk_ids = (
        np.cumsum(pc.binary_length(lines["line"]).to_numpy(), dtype=np.int64)
        // CHUNK_BYTES
    )
    keys = np.stack(
        [
            lines["file"].dictionary_encode().indices.to_numpy(),
            lines["start"].to_numpy(),
            chunk_ids,
        ]
    )
    boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
    return (lines[start:stop] for start, stop in pairwise([0, *boundaries, len(lines)]))


def _scan_record_boundaries(lines: pa.RecordBatch, resumes: bool, before: int) -> dict:
    """Find the record offsets in a chunk, given its initial quote state and the split's record count so far.

    Each line either resets the quote state to a fixed value, preserves it or toggles it.
    """
    opens, stays_open, is_blank = (
        np.asarray(lines[name]) for name in ("opens", "stays_open", "is_blank")
    )
    reset_states = np.append(resumes, opens)
    toggle_counts = np.cumsum(np.append(False, opens & ~stays_open))
    last_reset_idx = np.maximum.accumulate(
        np.arange(len(reset_states)) * np.append(True, opens == stays_open)
    )
    is_open = reset_states[last_reset_idx] ^ (
        (toggle_counts - toggle_counts[last_reset_idx]) % 2 == 1
    )

    offsets = np.cumsum(np.append(0, pc.binary_length(lines["line"]).to_numpy() + 1))
    boundaries = np.union1d([0, len(lines)], np.flatnonzero(~is_open))
    is_record = is_open[boundaries[:-1]] | ~is_blank[boundaries[:-1]]
    return {
        "starts": offsets[boundaries[:-1][is_record]],
        "stops": offsets[boundaries[1:][is_record]] - 1,
        "before": before,
        "after": before + int(is_record.sum()) - int(is_open[-1]),
        "resumes": resumes,
        "is_open": bool(is_open[-1]),
    }


def _resolve_quote_state(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's correct parse result (``reading``), ``first`` record number and preceding files' row count."""
    end_states_expr = expr(
        "max_by(transform(readings, reading -> struct(reading.after, reading.is_open)), place)"
    )
    summaries = collect_bounded(
        chunks_df.groupBy("file", "start").agg(end_states_expr),
        MAX_SPLITS,
        "file splits",
    )
    splits, row_offset = [], 0
    for file, file_summaries in groupby(
        sorted(summaries), lambda summary: summary.file
    ):
        record_count, is_open = 0, False
        for _, start, end_states in file_summaries:
            state = {
                "assumption": int(is_open),
                "records": record_count,
                "earlier_rows": row_offset,
            }
            splits.append({"split": f"{start} {file}", **state})
            completed_count, is_open = end_states[is_open]
            record_count += completed_count
        if is_open:
            raise ValueError(
                f"A quote in record {record_count} of {file} is never closed; the header is record 0"
            )
        row_offset += max(record_count - 1, 0)
    states_df = create_local_table(chunks_df.sparkSession, splits, _STATE_SCHEMA)
    state_lookup = LookupTable(
        states_df, len(splits), sum(len(split["split"]) for split in splits)
    )
    joined_df = state_lookup.join(
        chunks_df.withColumn("split", concat_ws(" ", "start", "file")), "split"
    )
    return joined_df.selectExpr(
        "*",
        "readings[assumption] AS reading",
        "records + readings[assumption].before AS first",
    )


def _assemble_records(chunks_df: DataFrame) -> DataFrame:
    """Return each ``record``'s text, its per-file ``record_no`` and preceding files' row count (``earlier_rows``)."""

    def extract_fragments(condition: str) -> DataFrame:
        fragment_sql = "string(substring(text, reading.starts[at] + 1, reading.stops[at] - reading.starts[at]))"
        indices_sql = (
            f"filter(transform(reading.starts, (_, at) -> at), at -> {condition})"
        )
        explode_sql = f"inline(transform({indices_sql}, at -> struct(first + at AS record_no, {fragment_sql} AS record)))"
        return chunks_df.selectExpr(
            "file", "earlier_rows", "start", "place", explode_sql
        )

    spans_chunks_sql = "(at = 0 AND reading.resumes OR at = size(reading.starts) - 1 AND reading.is_open)"
    sorted_fragments = sort_array(collect_list(struct("start", "place", "record")))[
        "record"
    ]
    fragments_by_record = extract_fragments(spans_chunks_sql).groupBy(
        "file", "earlier_rows", "record_no"
    )
    reassembled_df = fragments_by_record.agg(
        array_join(sorted_fragments, "\n").alias("record")
    )
    records_df = (
        extract_fragments(f"NOT {spans_chunks_sql}")
        .drop("start", "place")
        .unionByName(reassembled_df)
    )
    return records_df.withColumn(
        "record",
        expr("IF(endswith(record, '\\r'), left(record, length(record) - 1), record)"),
    )
