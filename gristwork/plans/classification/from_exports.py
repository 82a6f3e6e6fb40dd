"""End-to-end pipeline from raw accident CSV exports to an evaluated model, tracking every input line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from gristwork.operators.arrays import assemble_vector
from gristwork.operators.balancing import in_undersample
from gristwork.operators.columns import union_by_name
from gristwork.operators.datasets import SPLIT_COLUMN, TEST, TRAIN, TrainTestSplit
from gristwork.operators.models.additive import AdditiveClassifier
from gristwork.operators.models.class_moments import ClassMoments
from gristwork.operators.models.naive_bayes import SIGNED_VARIANTS, fit_naive_bayes
from gristwork.operators.models.trials import (
    select_best_trial,
    evaluate_predictions,
    build_param_grid,
)
from gristwork.plans.classification.reports import winner_tables
from gristwork.plans.comparison.stages import distinct_features
from gristwork.plans.encoding.accidents import split_and_encode
from gristwork.plans.ingest.accidents import accident_csv_ingest
from gristwork.plans.inputs import (
    impute_with_mode,
    standardised,
    drop_all_null_features,
)
from gristwork.runtime import create_local_table
from gristwork.sources.outputs import Outputs
from gristwork.sources.settings import read_code_maps

KEY, TARGET = "crash_id", "crash_type"
QUARANTINE = "quarantine"
UNLABELLED = "unlabelled"
DESTINATIONS = (QUARANTINE, UNLABELLED, TRAIN, TEST)


def accident_csv_to_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    separator: str = ",",
    decimal_mark: str = ".",
) -> DataFrame:
    """Ingest and preprocess accident exports, train a naive Bayes model, and return each input line's destination.

    A line's ``destination`` is ``quarantine`` if it cannot be parsed, ``unlabelled`` if it has no known label, and
    otherwise ``train`` or ``test``, split chronologically. The other columns are set only for train and test rows: the
    ``actual`` class, whether the row is in the balanced training set that the model was ``fitted`` on, and the
    ``probability`` of class 1 and the ``predicted`` class from the ``variant`` with the higher test accuracy.

    Each stage reads the previous stage's output: ``accidents`` (alongside ``quarantine`` and ``headers``), ``encoded``,
    the train/test splits in ``filled``, ``scaled`` and ``balanced``, and finally ``train`` and ``test`` with redundant
    features removed. Also writes the best ``model``, its ``metrics`` and ``confusion``, and the ``line_counts`` per
    destination.
    """
    outputs = Outputs.of(spark, out_dir, "accident_csv_to_model")
    accident_csv_ingest(spark, data_dir, outputs.folder, files, separator, decimal_mark)
    encoded = outputs.write(
        "encoded",
        split_and_encode(outputs.read("accidents"), read_code_maps(spark, data_dir)),
    )
    labelled = TrainTestSplit.from_split(encoded.dropna(subset=TARGET), KEY, TARGET)
    imputed = outputs.section("filled").write_pair(
        impute_with_mode(drop_all_null_features(labelled))
    )
    scaled = outputs.section("scaled").write_pair(standardised(imputed))
    is_sampled = in_undersample(scaled.train, KEY, TARGET)
    balanced = outputs.section("balanced").write_pair(
        scaled.with_train(scaled.train.where(is_sampled))
    )
    prepared = outputs.write_pair(distinct_features(balanced))
    variant, model = _select_best_model(prepared, outputs)

    scored = scaled.stacked().withColumn("vector", assemble_vector(prepared.features))
    scored = scored.select(
        col(KEY).alias("line_id"),
        col(SPLIT_COLUMN).alias("destination"),
        col(TARGET).cast("long").alias("actual"),
        ((col(SPLIT_COLUMN) == TRAIN) & is_sampled).alias("fitted"),
        lit(variant).alias("variant"),
        model.probability(1).alias("probability"),
    )
    lines = union_by_name(
        [
            scored.withColumn("predicted", _predict_label(col("probability"))),
            encoded.where(col(TARGET).isNull()).selectExpr(
                f"{KEY} AS line_id", f"'{UNLABELLED}' AS destination"
            ),
            outputs.read(QUARANTINE).selectExpr(
                "line_id", f"'{QUARANTINE}' AS destination"
            ),
        ]
    )
    outputs.write("line_counts", _count_lines_by_destination(lines))
    return lines


def _select_best_model(
    data: TrainTestSplit, outputs: Outputs
) -> tuple[str, AdditiveClassifier]:
    """Fit both variants from one aggregation, evaluate them in one pass, and write the best model."""
    class_moments = ClassMoments.of(data.points(TRAIN))
    models = {
        variant: fit_naive_bayes(class_moments, variant) for variant in SIGNED_VARIANTS
    }
    predictions = array(
        *(_predict_label(model.probability(1)) for model in models.values())
    )
    trials = evaluate_predictions(
        data.points(TRAIN, TEST).withColumn("predictions", predictions),
        build_param_grid(variant=models),
    )
    best_trial = select_best_trial(trials)
    variant = best_trial.settings["variant"]
    tables = winner_tables(data.spark, ["variant"], {(variant,): best_trial})
    outputs.write_all({"model": models[variant].to_table(data.spark), **tables})
    return variant, models[variant]


def _predict_label(probability: Column) -> Column:
    return (probability > 0.5).cast("long")


def _count_lines_by_destination(lines: DataFrame) -> DataFrame:
    counts = dict(lines.groupBy("destination").count().collect())
    rows = (
        {"destination": name, "n_lines": counts.get(name, 0)} for name in DESTINATIONS
    )
    return create_local_table(
        lines.sparkSession, rows, "destination string, n_lines bigint"
    )
