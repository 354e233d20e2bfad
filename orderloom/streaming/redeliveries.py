"""Deduplication of redelivered messages, regardless of how many duplicates arrive or how late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from orderloom.operators.frames import time_range_filter
from orderloom.operators.joins import null_safe_join
from orderloom.sources.tables import Table

# Number of shards per key in the first deduplication pass. Changing it does not invalidate checkpoints.
DEDUP_SHARDS = 64


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, using streaming state so the result can feed an aggregation.

    Streaming ``dropDuplicates`` does no map-side deduplication, so a heavily redelivered message would overload
    one task. A salted first pass limits each key to one row per shard before the final shuffle.
    """
    salted_df = stream_df.withColumn("_lane", spark_partition_id() % DEDUP_SHARDS)
    return (
        salted_df.dropDuplicates([*key_columns, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(key_columns))
    )


def deduplicate_batch(
    log: Table,
    batch_df: DataFrame,
    batch_id: int,
    key_columns: Sequence[str],
    ts_column: str,
) -> DataFrame:
    """Return the distinct rows whose key is not in an earlier batch of ``log``. The caller must append them to it.

    Duplicates must share the same non-null ``ts_column`` value, as only the batch's time range is read from the log.
    """
    if batch_id == 0:
        return batch_df.distinct()
    seen_df = log.read_batches(range(batch_id)).filter(
        time_range_filter(batch_df, ts_column)
    )
    return null_safe_join(
        batch_df.distinct(), seen_df.select(*key_columns), key_columns, "left_anti"
    )
