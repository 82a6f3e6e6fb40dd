"""Incrementally maintained traffic tables that handle out-of-order readings, duplicates and corrections.

The state store holds the latest reading for each slot and is mirrored to a table bucketed by week. Each micro-batch
recomputes only the affected hours or weeks, reading only those weeks' buckets. All row processing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, min_by, zeroifnull

from gristwork.functions.dates import epoch_days, period_start
from gristwork.operators.columns import get_latest_rows
from gristwork.plans.traffic.readings import COUNTS, SMOOTHING_POINTS
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import stream_table
from gristwork.streaming.running import run_stream
from gristwork.streaming.upserts import UpsertTable

SLOT_KEY_COLUMNS = ("sensor_id", "slot_start")
SMOOTHING_ALPHA = 0.1

HOURLY_SCHEMA = "sensor_id bigint, hour_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in ("n_slots", "n_totals", *COUNTS)
)
WEEK_SCHEMA = """
    sensor_id bigint, week int, n bigint, last_slot timestamp_ntz, first_total bigint, weighted double,
    newest array<bigint>
"""
FORECAST_SCHEMA = """
    sensor_id bigint, n bigint, last_slot timestamp_ntz, persistence bigint, moving_mean double, smoothed_level double
"""


def stream_traffic_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert aggregates for each sensor and hour with a changed slot into ``hourly``, and return that table."""
    outputs = Outputs.of(spark, out_dir, "stream_traffic_hourly")
    hourly_table = UpsertTable(
        outputs.path("hourly"), ["sensor_id", "hour_start"], HOURLY_SCHEMA
    )

    def upsert_hourly(slots_df: DataFrame, batch_id: int) -> None:
        hourly_df = slots_df.groupBy("sensor_id", "hour_start").agg(
            count("*").alias("n_slots"),
            count("total").alias("n_totals"),
            *(zeroifnull(F.sum(name)).alias(name) for name in COUNTS),
        )
        hourly_table.upsert(hourly_df, batch_id)

    _run_slot_updates(
        stream_table(spark, data_dir, "traffic_counts"),
        COUNTS,
        "hour_start",
        upsert_hourly,
        outputs,
        every,
    )
    return hourly_table.read(spark)


def stream_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert three next-slot forecasts for each sensor with a changed slot into ``forecasts``, and return that table.

    The forecasts are the latest total, the 15-point moving average and the exponentially smoothed level. Each is
    aggregated from weekly summaries, so a late correction recomputes only its own week rather than the whole series.
    """
    outputs = Outputs.of(spark, out_dir, "stream_traffic_forecast")
    weekly_table = UpsertTable(
        outputs.path("week_summaries"),
        ["sensor_id", "week"],
        WEEK_SCHEMA,
        bucket_by="sensor_id",
    )
    forecast_table = UpsertTable(
        outputs.path("forecasts"), ["sensor_id"], FORECAST_SCHEMA
    )

    def upsert_forecasts(slots_df: DataFrame, batch_id: int) -> None:
        forecast_table.upsert(
            _forecast_from_weekly_summaries(
                weekly_table.merge(
                    _aggregate_slots_by_week(slots_df), batch_id, ["sensor_id"]
                )
            ),
            batch_id,
        )

    _run_slot_updates(
        stream_table(spark, data_dir, "traffic_counts"),
        ["total"],
        "week",
        upsert_forecasts,
        outputs,
        every,
    )
    # A sensor whose totals were all retracted keeps a tombstone row (n = 0) that supersedes its earlier forecast.
    return forecast_table.read(spark).where("n > 0")


def _run_slot_updates(
    readings_df: DataFrame,
    count_cols: Sequence[str],
    period_col: str,
    process_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    every: str | None,
) -> None:
    """For each micro-batch, call ``process_batch`` with all current slots of each sensor and period with new data."""
    slot_start = col("slot_start")
    period_exprs = {
        "week": floor(epoch_days(slot_start) / 7).cast("int"),
        "hour_start": period_start(slot_start, "hour"),
    }
    latest_df = get_latest_rows(
        readings_df.select(*SLOT_KEY_COLUMNS, "reading_id", *count_cols),
        SLOT_KEY_COLUMNS,
        "reading_id",
    ).withColumns(period_exprs)
    slots_table = UpsertTable(
        outputs.path("slots"),
        SLOT_KEY_COLUMNS,
        latest_df.schema.toDDL(),
        bucket_by="week",
    )
    group_cols = list(dict.fromkeys(["sensor_id", "week", period_col]))

    def merge_batch(changes_df: DataFrame, batch_id: int) -> None:
        process_batch(slots_table.merge(changes_df, batch_id, group_cols), batch_id)

    run_stream(
        latest_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        outputs,
        every,
    )


def _aggregate_slots_by_week(slots_df: DataFrame) -> DataFrame:
    """Aggregate slots into one summary per sensor and week.

    ``weighted`` is the week's contribution to the smoothed level at the end of that week, and ``newest`` holds its
    most recent totals, latest first.
    """
    latest_first_window = Window.partitionBy("sensor_id", "week").orderBy(
        desc("slot_start")
    )
    later_slots_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    with_age_df = slots_df.withColumns(
        {
            "age": count("total").over(later_slots_window),
            "slot": expr("nvl2(total, slot_start, NULL)"),
        }
    )
    recent_totals_sql = f"collect_list(IF(total IS NOT NULL AND age < {SMOOTHING_POINTS}, struct(age, total), NULL))"
    return with_age_df.groupBy("sensor_id", "week").agg(
        count("total").alias("n"),
        F.max("slot").alias("last_slot"),
        min_by("total", "slot").alias("first_total"),
        F.sum(col("total") * SMOOTHING_ALPHA * F.pow(1 - SMOOTHING_ALPHA, "age")).alias(
            "weighted"
        ),
        expr(f"array_sort({recent_totals_sql}).total").alias("newest"),
    )


def _forecast_from_weekly_summaries(weekly_df: DataFrame) -> DataFrame:
    later_weeks_window = (
        Window.partitionBy("sensor_id")
        .orderBy(desc("week"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recent_totals_sql = f"collect_list(IF(n > 0 AND age < {SMOOTHING_POINTS}, struct(age, newest), NULL))"
    sensor_summary_df = (
        weekly_df.withColumn("age", zeroifnull(F.sum("n").over(later_weeks_window)))
        .groupBy("sensor_id")
        .agg(
            F.sum("n").alias("n"),
            F.max("last_slot").alias("last_slot"),
            min_by("first_total", "last_slot").alias("first_total"),
            F.sum(col("weighted") * F.pow(1 - SMOOTHING_ALPHA, "age")).alias(
                "weighted"
            ),
            expr(
                f"slice(flatten(array_sort({recent_totals_sql}).newest), 1, {SMOOTHING_POINTS})"
            ).alias("newest"),
        )
    )
    return sensor_summary_df.selectExpr(
        "sensor_id",
        "n",
        "last_slot",
        "get(newest, 0) AS persistence",
        f"IF(n >= {SMOOTHING_POINTS}, aggregate(newest, 0L, (a, b) -> a + b) / size(newest), NULL) AS moving_mean",
        f"weighted + first_total * pow({1 - SMOOTHING_ALPHA}D, n) AS smoothed_level",
    )
