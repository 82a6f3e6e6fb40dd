"""Streaming jobs that encode and score incoming flight requests.

A request may be redelivered weeks later, so request IDs stay in the state store indefinitely. The fitted model is saved
next to the checkpoint on the first run and reloaded on restart, so every request is processed with the same model.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gristwork.operators.arrays import assemble_vector
from gristwork.operators.encoding import TableEncoder, encode_with_mapping
from gristwork.operators.imputation import Imputer
from gristwork.operators.models.additive import AdditiveClassifier
from gristwork.operators.models.class_moments import ClassMoments
from gristwork.operators.models.naive_bayes import fit_naive_bayes
from gristwork.plans.encoding.flights import ENCODED_COLUMNS, fit_flight_encoder
from gristwork.runtime import materialize
from gristwork.sources.outputs import Outputs
from gristwork.sources.paths import exists
from gristwork.sources.settings import build_code_maps
from gristwork.sources.tables import read_table, stream_table
from gristwork.streaming.running import deduplicate_within_partitions, run_stream

SCORING_NUMERIC_COLUMNS = (
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "flight_distance",
    "flight_month",
    "day_of_week",
)
SCORING_CATEGORICAL_COLUMNS = ("operating_airline", "origin_state")


def stream_request_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Encode new requests with the encoder fitted on ``flights``, append them to ``encoded`` and return that table."""
    outputs = Outputs.of(spark, out_dir, "stream_request_encode")
    encoder_outputs = outputs.section("encoder")
    if not TableEncoder.is_saved(encoder_outputs):
        fit_flight_encoder(
            spark, data_dir, read_table(spark, data_dir, "flights")
        ).save(encoder_outputs)
    encoder = TableEncoder.load(encoder_outputs)
    requests_df = stream_table(spark, data_dir, "flight_requests")

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        return encoder.transform(batch_df).select("request_id", *ENCODED_COLUMNS)

    # Materializing a micro-batch lets its hot keys be counted and salted. A replay overwrites only its own partition.
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        encode_batch(materialize(batch_df)).write.mode("overwrite").parquet(
            f"{outputs.path('encoded')}/batch={batch_id}"
        )

    run_stream(
        _deduplicate_requests(requests_df).writeStream.foreachBatch(write_batch),
        outputs,
        every,
    )
    if not exists(spark, outputs.path("encoded")):
        return encode_batch(spark.createDataFrame([], requests_df.schema))
    return outputs.read("encoded").drop("batch")


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each new request's Gaussian naive Bayes cancellation probability to ``scores`` and return that table."""
    outputs = Outputs.of(spark, out_dir, "stream_request_scoring")
    model_outputs = outputs.section("model")
    if model_outputs.finished_at("classifier") is None:
        code_maps = build_code_maps(
            model_outputs.write("code_maps", read_table(spark, data_dir, "code_maps"))
        )
        flights_df = read_table(spark, data_dir, "flights").withColumn(
            "label", col("cancelled").cast("long")
        )
        class_moments = ClassMoments.of(
            _add_feature_vector(flights_df.where("label IS NOT NULL"), code_maps)
        )
        if not class_moments.labels:
            raise ValueError(
                "No flight says whether it was cancelled, so there is nothing to learn from"
            )
        model_outputs.write(
            "classifier", fit_naive_bayes(class_moments, "gaussian").to_table(spark)
        )

    model = AdditiveClassifier.from_table(model_outputs.read("classifier"))
    requests_df = _add_feature_vector(
        stream_table(spark, data_dir, "flight_requests"),
        build_code_maps(model_outputs.read("code_maps")),
    )
    scores_df = _deduplicate_requests(
        requests_df.select(
            "request_id", "sent_at", model.probability(1).alias("probability")
        )
    )
    return _append_to_file_sink(
        scores_df.withColumn("predicted", col("probability") > 0.5),
        outputs,
        "scores",
        every,
    )


def _add_feature_vector(
    flights_df: DataFrame, code_maps: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    feature_cols = [*SCORING_NUMERIC_COLUMNS, *SCORING_CATEGORICAL_COLUMNS]
    encoded_df = encode_with_mapping(
        flights_df, {name: code_maps[name] for name in SCORING_CATEGORICAL_COLUMNS}
    )
    return Imputer.of_markers(encoded_df, feature_cols)(encoded_df).withColumn(
        "vector", assemble_vector(feature_cols)
    )


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    return deduplicate_within_partitions(
        requests_df, ["request_id"], "sent_at"
    ).dropDuplicates(["request_id"])


def _append_to_file_sink(
    stream_df: DataFrame, outputs: Outputs, name: str, every: str | None
) -> DataFrame:
    """Append a stream to a Parquet file sink and return the output table.

    The sink's metadata log records each batch's files, so replayed batches are neither lost nor duplicated.
    """
    run_stream(
        stream_df.writeStream.format("parquet").option("path", outputs.path(name)),
        outputs,
        every,
    )
    return outputs.read(name, stream_df.schema)
