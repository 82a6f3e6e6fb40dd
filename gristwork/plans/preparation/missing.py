"""Missing-value handling for the flight and accident data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType

from gristwork.functions.sql import quoted
from gristwork.operators.columns import (
    columns_of_type,
    existing_columns,
    with_sql_columns,
)
from gristwork.operators.datasets import TrainTestSplit
from gristwork.operators.imputation import (
    Imputer,
    apply_fills,
    drop_sparse,
    compute_knn_fills,
)
from gristwork.plans.inputs import (
    load_accident_train_test,
    impute_with_mode,
    standardised,
)
from gristwork.runtime import repartition_small_scan, store
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

# These columns are null for cancelled flights, so dropping incomplete rows would remove the positive class.
ARRIVAL_COLUMNS = (
    *(
        "arr_time",
        "arr_delay_minutes",
        "arr_delay",
        "arr_del15",
        "arrival_delay_groups",
    ),
    *("air_time", "actual_elapsed_time", "wheels_on", "taxi_in"),
)
DEPARTURE_COLUMNS = (
    *(
        "dep_time",
        "dep_delay_minutes",
        "dep_delay",
        "dep_del15",
        "departure_delay_groups",
    ),
    *("taxi_out", "wheels_off"),
)
MIN_COLUMN_COMPLETENESS = Fraction(7, 10)
MIN_ROW_COMPLETENESS = Fraction(9, 10)
EXCLUDED_FEATURES = ("crash_date",)


def flight_missing_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop the arrival columns, fill nulls in the departure columns with zero, then drop sparse columns and rows.

    Returns the imputed columns of the retained flights, and writes all their remaining columns as CSV to ``flights``.
    """
    imputer = Imputer({**dict.fromkeys(DEPARTURE_COLUMNS, 0.0), "tail_number": "0"})
    flights = imputer(read_table(spark, data_dir, "flights").drop(*ARRIVAL_COLUMNS))
    filtered_df, dropped_columns = drop_sparse(
        flights,
        flights.drop("flight_id").columns,
        MIN_COLUMN_COMPLETENESS,
        MIN_ROW_COMPLETENESS,
    )
    Outputs.of(spark, out_dir, "flight_missing_drop").write_csv(
        "flights", repartition_small_scan(filtered_df.drop("n_values"))
    )
    dropped_array = lit(sorted(dropped_columns)).cast("array<string>")
    return filtered_df.select(
        "flight_id",
        *imputer.values,
        "n_values",
        dropped_array.alias("dropped_variables"),
    )


def impute_mean_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute accident columns with the mean if numeric, or with the mode if categorical or binary."""
    accidents = read_table(spark, data_dir, "accidents")
    numeric_columns = columns_of_type(accidents, NumericType, without=["crash_id"])
    accidents = with_sql_columns(
        accidents, {name: f"double({name})" for name in numeric_columns}
    )
    return Imputer.of_means_and_modes(
        accidents, accidents.drop("crash_id", "crash_date").columns
    )(accidents)


def impute_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null accident features with sentinel values (-1 or NA) so that models can use missingness as a signal."""
    accidents = read_table(spark, data_dir, "accidents")
    return Imputer.of_markers(
        accidents, accidents.drop("crash_id", "crash_date", "crash_type").columns
    )(accidents)


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the accident features in both splits using only training set statistics."""
    return standardised(
        impute_with_mode(load_accident_train_test(spark, data_dir), otherwise=None)
    ).stacked()


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing accident feature with the mean of the five nearest neighbours that have a value for it.

    ``crash_date`` is excluded because its scale would dominate the distance.
    """
    dataset = load_accident_train_test(spark, data_dir)
    return compute_knn_fills(
        dataset.stacked(), dataset.key, _get_comparison_features(dataset)
    )


def impute_knn_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all accident records imputed as in ``impute_knn``, with each row's original null count as ``n_missing``.

    ``crash_date`` is also imputed from the nearest neighbours, although it is excluded from the distance. Writes
    the imputed ``train`` and ``test`` splits for downstream jobs.
    """
    dataset = load_accident_train_test(spark, data_dir)
    records = dataset.stacked()
    fill_values = compute_knn_fills(
        records,
        dataset.key,
        _get_comparison_features(dataset),
        uncompared=existing_columns(records, EXCLUDED_FEATURES),
    )
    null_count_sql = " + ".join(
        ["0L", *(f"int({quoted(name)} IS NULL)" for name in dataset.features)]
    )
    imputed_df = store(
        apply_fills(
            records.withColumn("n_missing", expr(null_count_sql)),
            dataset.key,
            dataset.features,
            fill_values,
        )
    )
    outputs = Outputs.of(spark, out_dir, "impute_knn_table")
    outputs.write_pair(
        TrainTestSplit.from_split(
            imputed_df.drop("n_missing"), dataset.key, dataset.target
        )
    )
    return imputed_df


def _get_comparison_features(dataset: TrainTestSplit) -> list[str]:
    return [name for name in dataset.features if name not in EXCLUDED_FEATURES]
