"""Concept hierarchies: ordered rules that map values to coarser-grained labels, and row counts per level."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit
from pyspark.sql.types import DataType, NumericType

from gristwork.functions.dates import DATE_PARTS
from gristwork.functions.sql import literal, quoted
from gristwork.operators.columns import (
    group_columns_by_type,
    require_columns,
    with_sql_columns,
    union_by_name,
)
from gristwork.operators.statistics import frequencies
from gristwork.runtime import create_local_table

RAW_LEVEL = "raw"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@dataclass(frozen=True)
class Rule:
    """A label and the conditions a value must all meet to receive it. The label defaults to the value itself.

    ``up_to`` is an inclusive numeric upper bound and ``one_of`` lists exact string matches. The other conditions
    list substrings to match against the upper-cased value.
    """

    group_label: str | None = None
    up_to: float | None = None
    one_of: Sequence[str] | None = None
    any_of: Sequence[str] | None = None
    all_of: Sequence[str] | None = None
    none_of: Sequence[str] | None = None


_RULES_TYPE = """array<struct<
    group_label: string, up_to: double, one_of: array<string>, any_of: array<string>, all_of: array<string>,
    none_of: array<string>>>"""

# Column name -> level name -> rules in order of precedence.
Hierarchies = Mapping[str, Mapping[str, Sequence[Rule]]]


def range_rules(upper_bounds: Sequence[float], labels: Sequence[str]) -> list[Rule]:
    """Build rules that bin numbers into right-closed intervals. The last label has no upper bound."""
    return [
        Rule(label, up_to=bound)
        for label, bound in zip(labels, [*upper_bounds, None], strict=True)
    ]


def lookup_rules(
    codes_by_label: Mapping[str, Sequence[str]], default: str | None = None
) -> list[Rule]:
    """Build rules that map codes to labels by exact match, such as states to regions."""
    return [
        *(Rule(label, one_of=codes) for label, codes in codes_by_label.items()),
        Rule(default),
    ]


def keyword_rules(
    keywords: Mapping[str, Sequence[str]], default: str | None = None
) -> list[Rule]:
    """Build rules that label values by keyword. An earlier keyword shadows any later one that contains it."""
    return [
        *(
            Rule(label, any_of=[*map(str.upper, words)])
            for label, words in keywords.items()
        ),
        Rule(default),
    ]


MONTH_LEVELS = {
    "quarter": range_rules([3, 6, 9], ["Q1", "Q2", "Q3", "Q4"]),
    "semester": range_rules([6], ["S1", "S2"]),
}
DAY_OF_MONTH_LEVELS = {
    "week_of_month": range_rules([7, 14, 21], ["W1", "W2", "W3", "W4"]),
    "month_part": range_rules([10, 20], ["early", "middle", "late"]),
}
# Days are numbered from Monday = 1.
DAY_OF_WEEK_LEVELS = {
    "day_name": range_rules(range(1, 7), DAY_NAMES),
    "week_part": range_rules([5], ["weekday", "weekend"]),
}
HOUR_LEVELS = {
    "day_part": range_rules([5, 11, 17], ["night", "morning", "afternoon", "evening"]),
    "rush": range_rules(
        [6, 8, 16, 18],
        ["off-peak", "morning rush", "work hours", "evening rush", "off-peak"],
    ),
}


def with_hierarchy_levels(
    df: DataFrame, hierarchies: Hierarchies, null_label: str | None = None
) -> DataFrame:
    """Add a ``<column>_<level>`` label column per level. Nulls get ``null_label``; unmatched values get null."""
    label_exprs = {}
    for column, levels in hierarchies.items():
        for level, rules in levels.items():
            label_sql = _build_label_sql(
                quoted(column),
                df.schema[column].dataType,
                _rules_to_sql_literal(rules, _RULES_TYPE),
            )
            label_exprs[f"{column}_{level}"] = (
                f"IF({quoted(column)} IS NULL, {literal(null_label)}, {label_sql})"
            )
    return with_sql_columns(df, label_exprs)


def with_date_parts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add the year, quarter, month and day of month of each date column."""
    return df.withColumns(
        {
            f"{name}_{level}": extract(quoted(name))
            for name in columns
            for level, extract in DATE_PARTS.items()
        }
    )


def count_by_level(df: DataFrame, hierarchies: Hierarchies) -> DataFrame:
    """Count rows per ``column_name``, ``level_name`` and ``group_label``. Level ``raw`` holds the original values.

    Values are pre-aggregated, so the rules are evaluated once per distinct value rather than once per row.
    """
    require_columns(df, hierarchies)
    if not hierarchies:
        return create_local_table(
            df.sparkSession,
            [],
            "column_name string, level_name string, group_label string, n bigint",
        )

    hierarchies_with_raw = {
        column: {RAW_LEVEL: [Rule()], **levels}
        for column, levels in hierarchies.items()
    }
    rules_sql = _rules_to_sql_literal(
        hierarchies_with_raw, f"map<string, map<string, {_RULES_TYPE}>>"
    )
    labelled_df = union_by_name(
        frequencies(df, columns)
        .selectExpr("*", f"explode(map_keys({rules_sql}[column_name])) AS level_name")
        .withColumn(
            "group_label",
            expr(
                _build_label_sql(
                    "value", data_type, f"{rules_sql}[column_name][level_name]"
                )
            ),
        )
        for data_type, columns in group_columns_by_type(df, hierarchies).items()
    )
    grouped = labelled_df.where("group_label IS NOT NULL").groupBy(
        "column_name", "level_name", "group_label"
    )
    return grouped.agg(F.sum("n").alias("n"))


def count_by_date_part(df: DataFrame, date_col: Column) -> DataFrame:
    """Count rows per year, quarter, month and day of month. The levels are independent, not nested."""
    daily_counts_df = df.groupBy(date_col.cast("date").alias("day")).count()
    date_parts = create_map(
        *(
            item
            for level, extract in DATE_PARTS.items()
            for item in (lit(level), extract("day"))
        )
    )
    levels_df = daily_counts_df.select(
        "count", explode(date_parts).alias("level_name", "level_value")
    ).where("level_value IS NOT NULL")
    return levels_df.groupBy("level_name", col("level_value").cast("long")).agg(
        F.sum("count").alias("n")
    )


def _rules_to_sql_literal(rules: Sequence[Rule] | Hierarchies, data_type: str) -> str:
    """Serialize rules as a single SQL constant, which keeps the query plan small regardless of their number."""
    return (
        f"from_json({literal(json.dumps(rules, default=asdict))}, {literal(data_type)})"
    )


def _build_label_sql(value_sql: str, data_type: DataType, rules_sql: str) -> str:
    """Build SQL that returns the label of the first rule matching a non-null value, or null if none matches."""
    string_sql = (
        f"string(floor({value_sql}))"
        if isinstance(data_type, NumericType)
        else f"string({value_sql})"
    )
    contains_word = f"_word -> contains(upper({string_sql}), _word)"
    match_condition = f"""
        (_rule.up_to IS NULL OR try_cast({value_sql} AS double) <= _rule.up_to)
        AND (_rule.one_of IS NULL OR array_contains(_rule.one_of, {string_sql}))
        AND (_rule.any_of IS NULL OR exists(_rule.any_of, {contains_word}))
        AND forall(_rule.all_of, {contains_word}) IS NOT FALSE
        AND exists(_rule.none_of, {contains_word}) IS NOT TRUE"""
    return f"get(transform(filter({rules_sql}, _rule -> {match_condition}), _rule -> coalesce(_rule.group_label, {string_sql})), 0)"
