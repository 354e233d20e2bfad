"""Shared helpers for starting checkpointed streaming queries and upserting micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.merge import merge_into
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import Table


def start(
    table: Table,
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint for ``table``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until it is stopped. Otherwise it processes
    all available input and terminates.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_upserts(
    table: Table,
    updates: DataFrame,
    key_columns: Sequence[str],
    partition_by: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``. Updates are full rows, so replaying a batch is idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(table.spark, batch_df) as source_df:
            merge_into(table, source_df, key_columns, partition_by)

    return start(table, updates, "update", upsert_batch, trigger_interval)
