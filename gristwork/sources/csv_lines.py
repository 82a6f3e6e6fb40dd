"""Line-based CSV reader that supports per-file headers and retains malformed lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, monotonically_increasing_id

from gristwork.functions.sql import literal, quoted
from gristwork.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from gristwork.operators.joins import LookupTable
from gristwork.operators.ordering import with_rank
from gristwork.runtime import materialize
from gristwork.sources.dialect import Dialect
from gristwork.sources.tables import normalize_decimal_mark_sql, nullify_missing_sql

STATUS_OK = "ok"
NUMBER_PATTERNS = {"bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``line_id``, ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    lines_df = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    numbered_df = with_rank(
        materialize(lines_df), ["file_name"], ["split_start", "line_id"], "line_no"
    )
    return numbered_df.select("line_id", "file_name", "line_no", "line_text")


def read_headers(
    lines_df: DataFrame, column_types: Mapping[str, str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Return one row per file that has a header.

    ``width`` is the header's field count, ``places`` holds the indices of the declared columns, and ``absent`` lists
    the declared columns that are missing.
    """
    declared_names_sql = literal(column_types.keys())
    headers_by_file = lines_df.where("line_no = 1 AND line_text <> ''").groupBy(
        "file_name"
    )
    names_df = headers_by_file.agg(
        dialect.split(min_by("line_text", "line_id")).alias("names")
    ).where("names IS NOT NULL")
    return names_df.selectExpr(
        "file_name",
        "size(names) AS width",
        f"transform({declared_names_sql}, name -> int(array_position(names, name)) - 1) AS places",
        f"array_except({declared_names_sql}, names) AS absent",
    )


def parse_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    column_types: Mapping[str, str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Parse each non-empty data line into a ``status`` and typed columns, which are null unless the status is ``ok``.

    The error statuses, in order of precedence, are ``bad_header``, ``bad_shape`` and ``bad_number``.
    """
    data_df = lines_df.where("line_no <> 1 AND line_text <> ''").withColumn(
        "fields", dialect.split(col("line_text"))
    )
    data_df = LookupTable.measured(headers_df).join(data_df, "file_name")
    data_df = data_df.withColumn(
        "texts",
        expr(
            f"transform(places, place -> {nullify_missing_sql('get(fields, place)')})"
        ),
    )

    decimal_marks = dict.fromkeys(NUMBER_PATTERNS, dialect.decimal_mark)
    fields = [
        (
            normalize_decimal_mark_sql(
                f"texts[{index}]", decimal_marks.get(data_type, ".")
            ),
            name,
            data_type,
        )
        for index, (name, data_type) in enumerate(column_types.items())
    ]
    bad_number_conditions = [
        f"{field_sql} IS NOT NULL AND NOT ({field_sql} RLIKE {literal(NUMBER_PATTERNS[data_type])} "
        f"AND (abs(double(try_cast({field_sql} AS {data_type}))) < double('inf')) IS TRUE)"
        for field_sql, _, data_type in fields
        if data_type in NUMBER_PATTERNS
    ]
    status_sql = f"""
        CASE WHEN absent IS NULL OR size(absent) > 0 THEN 'bad_header'
             WHEN fields IS NULL OR size(fields) <> width THEN 'bad_shape'
             WHEN {" OR ".join(bad_number_conditions) or "FALSE"} THEN 'bad_number'
             ELSE '{STATUS_OK}' END"""
    cast_exprs = [
        f"try_cast(IF(status = '{STATUS_OK}', {field_sql}, NULL) AS {data_type}) AS {quoted(name)}"
        for field_sql, name, data_type in fields
    ]
    return data_df.withColumn("status", expr(status_sql)).selectExpr(
        *lines_df.columns, "status", *cast_exprs
    )
