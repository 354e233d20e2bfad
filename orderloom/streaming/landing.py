"""Streaming ingestion of landed CSV records into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import truncate_to_day
from orderloom.ingest.landed import LOADED_RECORDS_TABLE, load_new_records
from orderloom.ingest.records import is_rejected
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import start


def load_records(
    warehouse: Warehouse, landed_records: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each record exactly once to its typed raw table, or quarantine it with a reject reason.

    Every record is tracked in a load log, which is used to detect duplicates from retried transfers, replayed batches
    and other load methods.
    """
    load_log = warehouse.table(LOADED_RECORDS_TABLE)
    return start(
        load_log,
        landed_records,
        "append",
        lambda batch_df, _: load_new_records(warehouse, batch_df),
        trigger_interval,
    )


def load_progress(warehouse: Warehouse) -> DataFrame:
    """Count files, loaded records and rejected records per extract and landing day."""
    return (
        warehouse.read(LOADED_RECORDS_TABLE)
        .groupBy("extract_name", truncate_to_day("landed_at").alias("landed_day"))
        .agg(
            count_distinct("file_name").alias("n_files"),
            count_if(~is_rejected()).alias("n_loaded"),
            count_if(is_rejected()).alias("n_rejected"),
        )
    )
