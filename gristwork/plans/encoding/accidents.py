"""Accident encoding jobs: target encoding by injury rate for profiling, and predefined code maps for modelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from gristwork.functions.dates import epoch_seconds, month_first_timestamp
from gristwork.operators.codebooks import NAME, Codebook
from gristwork.operators.columns import (
    columns_of_type,
    drop_rows_with_marker,
    move_column_to_end,
)
from gristwork.operators.datasets import SPLIT_COLUMN, TRAIN, TrainTestSplit
from gristwork.operators.encoding import (
    CYCLICAL_DECIMALS,
    infer_cycles_from_max,
    encode_cyclical,
    encode_with_mapping,
    encode_keywords,
)
from gristwork.operators.one_hot import OneHotEncoding
from gristwork.operators.sampling import split_in_order
from gristwork.plans.inputs import (
    ACCIDENT_LEAKAGE_COLUMNS,
    INJURY,
    INJURY_COUNTS,
    TRAIN_FRACTION,
)
from gristwork.runtime import run_concurrently, materialize, repartition_small_scan
from gristwork.sources.outputs import Outputs
from gristwork.sources.settings import read_code_maps
from gristwork.sources.tables import read_table

CYCLIC_COLUMNS = ("crash_hour", "crash_day_of_week", "crash_month")
SIN_COS_COLUMNS = tuple(
    f"{name}_{suffix}" for name in CYCLIC_COLUMNS for suffix in ("sin", "cos")
)
# Categorical columns: nominal ones have no natural order, ordinal ones do.
NOMINAL_COLUMNS = (
    "first_crash_type",
    "traffic_control_device",
    "trafficway_type",
    "alignment",
    "roadway_surface_cond",
    "road_defect",
    "prim_contributory_cause",
)
ORDINAL_COLUMNS = (
    "intersection_related_i",
    "lighting_condition",
    "damage",
    "most_severe_injury",
)
# Keyword-to-code mappings for the two road features extracted from the alignment column.
ALIGNMENT_CODES = {
    "alignment_curvature": {"CURVE": 0, "STRAIGHT": 1},
    "alignment_grade": {"LEVEL": 0, "GRADE": 1, "HILLCREST": 2},
}
FEATURES = (
    *(
        "crash_date",
        "weather_condition",
        "lighting_condition",
        "first_crash_type",
        "trafficway_type",
    ),
    *(
        "roadway_surface_cond",
        "road_defect",
        "intersection_related_i",
        "damage",
        "prim_contributory_cause",
    ),
    *("num_units", *ALIGNMENT_CODES, "traffic_control_device_group", *SIN_COS_COLUMNS),
)


def accident_rate_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode accidents for profiling, dropping rows that contain UNKNOWN.

    The rates are computed from every row's label, so do not train models on this output (target leakage).

    Nominal columns are target-encoded by injury rate and the weather is one-hot encoded. Ordinal columns use their
    predefined codes if these cover every value, and otherwise ranks, which are written to ``fallback_codes``.
    Writes ``encoded`` as CSV.
    """
    accidents = drop_rows_with_marker(read_table(spark, data_dir, "accidents"))
    ordinal_columns = (*ORDINAL_COLUMNS, "crash_type")

    def build_ordinal_codebook() -> tuple[Codebook, list[str]]:
        code_maps = read_code_maps(spark, data_dir)
        rank_codebook = Codebook.of_ranks(
            accidents, {name: [name] for name in ordinal_columns}
        )
        return rank_codebook.preferring(
            {name: code_maps[name] for name in ordinal_columns}
        )

    (ordinal_codebook, fallback_columns), rate_codebook, weather_encoder, cycles = (
        run_concurrently(
            spark,
            build_ordinal_codebook,
            lambda: Codebook.of_rates(
                accidents, NOMINAL_COLUMNS, col("crash_type") == INJURY
            ),
            lambda: OneHotEncoding.fit(accidents, ["weather_condition"]),
            lambda: infer_cycles_from_max(accidents, CYCLIC_COLUMNS),
        )
    )
    rate_encoded = rate_codebook.encode(
        repartition_small_scan(accidents), {name: name for name in NOMINAL_COLUMNS}
    )
    ordinal_encoded = ordinal_codebook.encode(
        rate_encoded, {name: name for name in ordinal_columns}
    )
    encoded = materialize(
        encode_cyclical(
            _with_epoch_date(weather_encoder.transform(ordinal_encoded)),
            cycles,
            CYCLICAL_DECIMALS,
        )
    )
    Outputs.of(spark, out_dir, "accident_rate_encode").write_all(
        {
            "fallback_codes": ordinal_codebook.entries.where(
                col(NAME).isin(fallback_columns)
            )
        },
        csv={
            "encoded": move_column_to_end(
                weather_encoder.as_columns(encoded), "crash_type"
            )
        },
    )
    feature_columns = (
        "crash_date",
        *NOMINAL_COLUMNS,
        *ORDINAL_COLUMNS,
        "weather_flags",
        "num_units",
        *INJURY_COUNTS,
        *SIN_COS_COLUMNS,
    )
    return weather_encoder.as_array(encoded, "weather_flags").select(
        "crash_id", *feature_columns, "crash_type"
    )


def accident_split_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split accidents 70/30 by time and encode both splits identically. Writes ``train`` and ``test`` as CSV."""
    encoded = split_and_encode(
        read_table(spark, data_dir, "accidents"), read_code_maps(spark, data_dir)
    )
    outputs = Outputs.of(spark, out_dir, "accident_split_encode")
    TrainTestSplit.from_split(encoded, "crash_id", "crash_type").write(
        outputs.write_csv
    )
    return encoded


def one_hot_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical columns of labelled accidents, treating null as its own category.

    Binary columns keep only the second category's indicator, since the first is just its complement.
    """
    accidents = read_table(spark, data_dir, "accidents").where("crash_type IS NOT NULL")
    categorical_columns = columns_of_type(accidents, StringType, without=["crash_date"])
    encoder = OneHotEncoding.fit(
        accidents, categorical_columns, null_category=True, one_flag_if_binary=True
    )
    return encoder.transform(accidents).selectExpr(
        "crash_id", f"{encoder.width}L AS n_flags", "hot_indices", "hot_names"
    )


def split_and_encode(
    accidents: DataFrame, code_maps: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Return each accident's ``split_name``, encoded features and target.

    Rows with a null date sort last in the chronological split. The encoding is fitted on the training set only.
    """
    encoded = encode_keywords(
        _with_epoch_date(
            repartition_small_scan(accidents.drop(*ACCIDENT_LEAKAGE_COLUMNS))
        ),
        "alignment",
        ALIGNMENT_CODES,
    )
    encoded = encode_with_mapping(
        encoded, {name: code_maps[name] for name in (*ORDINAL_COLUMNS, "crash_type")}
    )
    encoded = encode_with_mapping(
        encoded,
        {name: code_maps[name] for name in (*NOMINAL_COLUMNS, "weather_condition")},
        upper_case=True,
    )
    encoded = encoded.withColumnRenamed(
        "traffic_control_device", "traffic_control_device_group"
    )
    encoded = materialize(
        encoded.withColumn("num_units", col("num_units").cast("double"))
    )

    date = col("crash_date")
    split_df = split_in_order(
        encoded, [date.isNull(), date, col("crash_id")], TRAIN_FRACTION
    )
    cycles = infer_cycles_from_max(
        split_df.where(col(SPLIT_COLUMN) == TRAIN), CYCLIC_COLUMNS
    )
    return encode_cyclical(split_df, cycles, CYCLICAL_DECIMALS).select(
        "crash_id", SPLIT_COLUMN, *FEATURES, "crash_type"
    )


def _with_epoch_date(accidents: DataFrame) -> DataFrame:
    return accidents.withColumn(
        "crash_date", epoch_seconds(month_first_timestamp(col("crash_date")))
    )
