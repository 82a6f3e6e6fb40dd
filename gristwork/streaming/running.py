"""Helpers for running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gristwork.sources.outputs import Outputs


def run_stream(
    writer: DataStreamWriter, outputs: Outputs, trigger_interval: str | None
) -> None:
    """Process all data available since the last checkpoint, or run indefinitely if ``trigger_interval`` is set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", outputs.path("checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_within_partitions(
    stream_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep only the row with the highest ``version_col`` per key within each Arrow batch of a partition.

    Stateful operators have no map-side combine. Deduplicating before the shuffle prevents a hot key with many
    duplicates from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(version_col)
            indexed_keys = pa.table(sorted_batch.select(keys)).append_column(
                "place", [np.arange(len(sorted_batch))]
            )
            latest_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "max")]
            )
            yield sorted_batch.take(latest_indices["place_max"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
