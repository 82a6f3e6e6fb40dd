"""One-hot encoding. Indicators are stored sparsely, as a list of active indices, so no category has to be dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gristwork.functions.sql import literal, quoted
from gristwork.operators.codebooks import NAME, Codebook
from gristwork.operators.columns import count_non_nulls, with_sql_columns
from gristwork.runtime import collect_bounded, create_local_table

# Label used for the null category in indicator names.
NULL_CATEGORY_NAME = "nan"
MAX_DENSE_INDICATORS = 10_000


@dataclass(frozen=True)
class _IndicatorRange:
    """One column's indicator indices, from ``start``: its ``values`` categories, then null if ``with_null``."""

    column: str
    start: int
    values: int
    with_null: bool
    skipped: int

    @property
    def end(self) -> int:
        return self.start + self.values + self.with_null - self.skipped

    def flag_name(self) -> str:
        return f"{literal(self.column)} || '_' || coalesce(string({quoted(self.column)}), '{NULL_CATEGORY_NAME}')"

    def flag_of(self, rank_sql: str) -> str:
        rank_sql = (
            f"coalesce({rank_sql}, {self.values})" if self.with_null else rank_sql
        )
        return f"IF({rank_sql} >= {self.skipped}, bigint({rank_sql} + {literal(self.start - self.skipped)}), NULL)"


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted one-hot encoder. Indicators are indexed from 0 by column, then by category in code-point order."""

    ranks: Codebook
    spans: Sequence[_IndicatorRange]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        null_category: bool = False,
        one_flag_if_binary: bool = False,
    ) -> OneHotEncoding:
        """Learn the categories, optionally treating null as the last one and dropping the first of a binary column."""
        ranks = Codebook.of_ranks(df, {name: [name] for name in columns})
        row_count, non_null_counts = (
            count_non_nulls(df, columns)
            if null_category
            else (0, dict.fromkeys(columns, 0))
        )
        spans: list[_IndicatorRange] = []
        for name in columns:
            with_null = non_null_counts[name] < row_count
            skipped = int(one_flag_if_binary and ranks.size(name) + with_null == 2)
            spans.append(
                _IndicatorRange(
                    name,
                    spans[-1].end if spans else 0,
                    ranks.size(name),
                    with_null,
                    skipped,
                )
            )
        return cls(ranks, spans)

    @property
    def width(self) -> int:
        """The number of indicators."""
        return self.spans[-1].end if self.spans else 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with the active indicators' ascending ``hot_indices`` and their ``hot_names``."""
        rank_spans = {f"_rank_{i}": span for i, span in enumerate(self.spans)}
        copied_df = with_sql_columns(
            df, {rank_col: quoted(span.column) for rank_col, span in rank_spans.items()}
        )
        indexed_df = self.ranks.encode(
            copied_df, {rank_col: span.column for rank_col, span in rank_spans.items()}
        )
        index_exprs = [span.flag_of(rank_col) for rank_col, span in rank_spans.items()]
        name_exprs = [
            f"nvl2({index_expr}, {span.flag_name()}, NULL)"
            for index_expr, span in zip(index_exprs, self.spans)
        ]
        output_exprs = {
            "hot_indices": f"CAST(array_compact(array({', '.join(index_exprs)})) AS array<bigint>)",
            "hot_names": f"CAST(array_compact(array({', '.join(name_exprs)})) AS array<string>)",
        }
        return with_sql_columns(indexed_df, output_exprs).drop(
            *rank_spans, *(span.column for span in self.spans)
        )

    def legend(self) -> DataFrame:
        """Return a lookup table of the ``column_name`` and ``category`` for each ``hot_index``."""
        cases = "".join(
            f"WHEN {literal(span.column)} THEN {span.flag_of('code')} "
            for span in self.spans
        )
        categories_df = self.ranks.entries.selectExpr(
            NAME, "entry", f"CASE {NAME} {cases} END" if cases else "code"
        )
        null_rows = [
            {"column_name": span.column, "hot_index": span.end - 1}
            for span in self.spans
            if span.with_null
        ]
        schema = "column_name string, category string, hot_index bigint"
        return (
            create_local_table(categories_df.sparkSession, null_rows, schema)
            .union(categories_df)
            .where("hot_index IS NOT NULL")
        )

    def as_array(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Expand the sparse indicators of a transformed DataFrame into one dense boolean array."""
        dense_expr = f"transform(array_repeat(0, {self.width}), (_, flag) -> array_contains(hot_indices, bigint(flag)))"
        return encoded_df.withColumn(output_col, expr(dense_expr)).drop(
            "hot_indices", "hot_names"
        )

    def as_columns(self, encoded_df: DataFrame) -> DataFrame:
        """Expand the sparse indicators of a transformed DataFrame into boolean columns.

        Column names include the indicator index, because Spark resolves names case-insensitively.
        """
        lookup_rows = sorted(
            collect_bounded(self.legend(), MAX_DENSE_INDICATORS, "flag columns"),
            key=lambda row: row.hot_index,
        )
        indicator_exprs = {
            f"{column}_{index}_{NULL_CATEGORY_NAME if category is None else category}": f"array_contains(hot_indices, {index}L)"
            for column, category, index in lookup_rows
        }
        return with_sql_columns(encoded_df, indicator_exprs).drop(
            "hot_indices", "hot_names"
        )
