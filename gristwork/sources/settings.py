"""Readers for the small tables that configure the jobs."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gristwork.operators.hierarchy import Hierarchies, Rule
from gristwork.runtime import collect_bounded
from gristwork.sources.tables import read_table

MAX_SETTINGS_ROWS = 20_000


def read_code_maps(spark: SparkSession, data_dir: str) -> dict[str, dict[str, float]]:
    """Read the predefined category encodings from the ``code_maps`` table."""
    return build_code_maps(read_table(spark, data_dir, "code_maps"))


def build_code_maps(df: DataFrame) -> dict[str, dict[str, float]]:
    """Build a category-to-code mapping for each column. Columns without codes default to an empty mapping."""
    code_maps: dict[str, dict[str, float]] = defaultdict(dict)
    rows = collect_bounded(
        df.select("column_name", "category", "code_value"),
        MAX_SETTINGS_ROWS,
        "given codes",
    )
    for column, category, code in sorted(rows):
        code_maps[column][category] = float(code)
    return code_maps


def read_hierarchies(
    spark: SparkSession, data_dir: str, table_name: str
) -> Hierarchies:
    """Read the hierarchy rules for ``table_name``, grouped by column and level and ordered by rank."""
    rules_df = read_table(spark, data_dir, "hierarchy_rules").where(
        col("table_name") == table_name
    )
    hierarchies: dict[str, dict[str, list[Rule]]] = defaultdict(
        lambda: defaultdict(list)
    )
    rows = collect_bounded(rules_df, MAX_SETTINGS_ROWS, "hierarchy rules")
    for row in sorted(
        rows, key=lambda row: (row.column_name, row.level_name, row.rule_rank)
    ):
        rule = Rule(**{field.name: row[field.name] for field in fields(Rule)})
        hierarchies[row.column_name][row.level_name].append(rule)
    return hierarchies
