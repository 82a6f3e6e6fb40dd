"""Ingestion of accident report CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gristwork.operators.columns import move_column_to_end
from gristwork.runtime import materialize, repartition_small_scan, store
from gristwork.sources.csv_lines import STATUS_OK, parse_lines, read_headers, read_lines
from gristwork.sources.dialect import Dialect
from gristwork.sources.outputs import Outputs
from gristwork.sources.schemas import ACCIDENTS_SCHEMA, get_column_types
from gristwork.sources.tables import read_table

# The exports contain every accident column except the row number, crash_id.
VARIABLE_TYPES = {
    name: data_type
    for name, data_type in get_column_types(ACCIDENTS_SCHEMA).items()
    if name != "crash_id"
}


def accident_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    separator: str = ",",
    decimal_mark: str = ".",
) -> DataFrame:
    """Parse accident exports using each file's header, and return every data line with its status and typed values.

    Lines are read from the CSV ``files`` if given, otherwise from the ``accident_lines`` table. Valid lines are written
    to ``accidents`` and invalid ones, with their raw text, to ``quarantine``; ``headers`` lists each file's missing
    columns. The line ID is used as ``crash_id``, so downstream jobs can read the output table as is.
    """
    dialect = Dialect(separator, decimal_mark)
    lines = (
        read_lines(spark, files)
        if files
        else read_table(spark, data_dir, "accident_lines")
    )
    headers = materialize(read_headers(lines, VARIABLE_TYPES, dialect))
    parsed = parse_lines(
        repartition_small_scan(lines), headers, VARIABLE_TYPES, dialect
    )
    is_valid = col("status") == STATUS_OK
    parsed = store(parsed.withColumn("line_text", when(~is_valid, col("line_text"))))
    accidents = parsed.where(is_valid).select(
        col("line_id").alias("crash_id"), *VARIABLE_TYPES
    )
    Outputs.of(spark, out_dir, "accident_csv_ingest").write_all(
        {
            "accidents": move_column_to_end(accidents, "crash_type"),
            "quarantine": parsed.where(~is_valid).select(
                "line_id", "file_name", "line_no", "line_text", "status"
            ),
            "headers": headers.select("file_name", "width", "absent"),
        }
    )
    return parsed.select("line_id", "file_name", "status", *VARIABLE_TYPES)
