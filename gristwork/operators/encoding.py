"""Encode columns as numeric features using a spec that can be saved, so that new data gets the same codes."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, upper, zeroifnull
from pyspark.sql.types import BooleanType, StringType

from gristwork.functions.dates import (
    MINUTES_PER_DAY,
    clock_minutes,
    day_first_date,
    epoch_days,
)
from gristwork.functions.numbers import cyclical_features
from gristwork.functions.sql import literal, quoted
from gristwork.functions.text import lookup_code, number_flag, text_flag
from gristwork.operators.codebooks import Codebook
from gristwork.operators.columns import columns_of_type, existing_columns
from gristwork.operators.statistics import column_moments
from gristwork.runtime import run_concurrently, create_local_table
from gristwork.sources.outputs import Outputs

# Dictionary code for nulls and for values not seen during fitting.
UNSEEN_CODE = -1
CYCLICAL_DECIMALS = 6


@dataclass(frozen=True)
class EncodingSpec:
    """Per-column encoding configuration. Missing columns are skipped and unlisted columns pass through unchanged.

    ``dictionaries`` maps each learned dictionary to the columns that share it. ``cycles`` gives the start value and
    period of each column to encode as sine and cosine, after applying its ``codes`` if it has any.
    """

    dropped: Sequence[str] = ()
    flags: Sequence[str] = ()
    day_first_dates: Sequence[str] = ()
    codes: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    dictionaries: Mapping[str, Sequence[str]] = field(default_factory=dict)
    cycles: Mapping[str, Sequence[int]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableEncoder:
    """An encoding spec with its learned dictionaries. Supports both batch and streaming DataFrames."""

    recipe: EncodingSpec
    codebook: Codebook

    @classmethod
    def fit(cls, df: DataFrame, spec: EncodingSpec) -> TableEncoder:
        """Learn the spec's dictionaries from a DataFrame."""
        source_columns = {
            name: existing_columns(df, columns)
            for name, columns in spec.dictionaries.items()
        }
        return cls(spec, Codebook.of_ranks(df, source_columns))

    @classmethod
    def load(cls, outputs: Outputs) -> TableEncoder:
        """Load an encoder written by ``save``. The data it was fitted on is not needed."""
        if not cls.is_saved(outputs):
            raise FileNotFoundError(f"There is no saved encoder in {outputs.folder}")
        spec_json, codebook = run_concurrently(
            outputs.spark,
            lambda: outputs.read("recipe").first().json,
            lambda: Codebook.of(outputs.read("dictionaries")),
        )
        return cls(EncodingSpec(**json.loads(spec_json)), codebook)

    @staticmethod
    def is_saved(outputs: Outputs) -> bool:
        """Return whether the output folder contains a fully written encoder."""
        return all(
            outputs.finished_at(name) is not None for name in ("recipe", "dictionaries")
        )

    def save(self, outputs: Outputs) -> None:
        """Write the spec as JSON and the dictionaries as a table."""
        spec_df = create_local_table(
            outputs.spark, [{"json": json.dumps(asdict(self.recipe))}], "json string"
        )
        outputs.write_all({"recipe": spec_df, "dictionaries": self.codebook.entries})

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode a batch or streaming DataFrame."""
        spec = self.recipe
        df = df.drop(*spec.dropped)
        string_columns = columns_of_type(df, StringType)
        encoded_columns = {}
        for name in existing_columns(df, spec.flags):
            encoded_columns[name] = (
                text_flag if name in string_columns else number_flag
            )(df[quoted(name)])
        for name in existing_columns(df, spec.day_first_dates):
            date = df[quoted(name)]
            encoded_columns[name] = epoch_days(
                day_first_date(date) if name in string_columns else date
            ).cast("double")
        df = encode_with_mapping(df.withColumns(encoded_columns), spec.codes)
        dictionary_by_column = {
            column: name
            for name, columns in spec.dictionaries.items()
            for column in existing_columns(df, columns)
        }
        return encode_cyclical(
            self.codebook.encode(df, dictionary_by_column, UNSEEN_CODE), spec.cycles
        )


def encode_with_mapping(
    df: DataFrame, codes: Mapping[str, Mapping[str, float]], upper_case: bool = False
) -> DataFrame:
    """Map categories to the given ranks or scores, optionally upper-casing first. Unmapped categories become null."""
    return df.withColumns(
        {
            name: lookup_code(
                upper(quoted(name)) if upper_case else quoted(name), codes[name]
            )
            for name in existing_columns(df, codes)
        }
    )


def encode_cyclical(
    df: DataFrame, cycles: Mapping[str, Sequence[float]], decimals: int | None = None
) -> DataFrame:
    """Replace each column with sine and cosine features, given its start value and period."""
    columns = existing_columns(df, cycles)
    features: dict[str, Column] = {}
    for name in columns:
        start, period = cycles[name]
        features |= cyclical_features(
            name,
            expr(f"try_cast({quoted(name)} AS double) - {literal(start)}"),
            period,
            decimals,
        )
    return df.withColumns(features).drop(*columns)


def infer_cycles_from_max(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[int, float | None]]:
    """Use each column's observed maximum as its period. Note that this gives hour 23 the same encoding as hour 0."""
    return {
        name: (0, moments.maximum)
        for name, moments in column_moments(df, columns).items()
    }


def encode_clock_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace HHMM numbers with 24-hour cyclical features. Null and invalid times are treated as midnight."""
    minutes = {
        name: zeroifnull(clock_minutes(df[quoted(name)]))
        for name in existing_columns(df, columns)
    }
    return encode_cyclical(
        df.withColumns(minutes),
        dict.fromkeys(minutes, (0, MINUTES_PER_DAY)),
        CYCLICAL_DECIMALS,
    )


def encode_keywords(
    df: DataFrame, column: str, features: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Split a compound category into features, each encoded by the first listed keyword found in the upper-cased text."""

    def encode_first_match(codes: Mapping[str, float]) -> Column:
        cases = (
            f"WHEN contains(upper({quoted(column)}), {literal(keyword)}) THEN {literal(float(code))}"
            for keyword, code in codes.items()
        )
        return expr(f"CASE {' '.join(cases)} END")

    return df.withColumns(
        {name: encode_first_match(codes) for name, codes in features.items()}
    ).drop(column)


def encode_label(df: DataFrame, target: str, classes: Sequence) -> DataFrame:
    """Replace the target with its index in ``classes``. A boolean target becomes 0 or 1."""
    if target in columns_of_type(df, BooleanType):
        classes = [False, True]
    return df.withColumn(
        target,
        expr(f"nullif(array_position({literal(classes)}, {quoted(target)}), 0) - 1"),
    )
