"""Helpers for writing streams with ``foreachBatch``."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.sources.table import PartitionedTable


def for_each_batch(
    stream_df: DataFrame,
    output_table: PartitionedTable,
    write_batch: Callable[[DataFrame, int], object],
    every: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Create ``output_table`` and call ``write_batch`` for each micro-batch. A failed batch is replayed on restart."""
    output_table.create()
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output_table.path}/_state/checkpoint")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def publish_idempotently(
    table: PartitionedTable,
    batch_id: int,
    df: DataFrame,
    replaced: DataFrame | None = None,
) -> None:
    """Commit a micro-batch's result unless ``batch_id`` has already been committed."""
    last_commit = table.progress("stream")
    if last_commit is None or batch_id > last_commit["batch_id"]:
        table.publish(
            df, table.last_batch(), replaced, {"stream": {"batch_id": batch_id}}
        )
