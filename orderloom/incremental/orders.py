"""Incremental updates to the orders table from the order change (CDC) feed.

The feed delivers at least once and out of order. Each row therefore stores its last applied change, and
deleted orders are kept as tombstones, so that stale, late-arriving changes can be detected and ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from orderloom.functions.dates import truncate_to_month
from orderloom.operators.frames import latest_per_key
from orderloom.sources.merge import merge_into
from orderloom.sources.schemas import EXTRACTS
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import Table

ORDERS_TABLE = "current.orders"
ORDER_COLUMNS = EXTRACTS["orders"].names

# Changes are ordered by event time, then by change ID. Arrival time is ignored.
CHANGE_SEQUENCE_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest version of each changed order, with its change ID, change time and ``is_deleted`` flag."""
    return latest_per_key(
        changes.drop("received_at"), ["order_id"], CHANGE_SEQUENCE_COLUMNS
    ).select(
        *ORDER_COLUMNS,
        col("change_id").alias("last_change_id"),
        col("changed_at").alias("last_changed_at"),
        "is_deleted",
    )


def exclude_deleted(orders: DataFrame) -> DataFrame:
    """Filter out soft-deleted orders."""
    return orders.filter(~col("is_deleted"))


def write_snapshot(table: Table, raw_orders: DataFrame) -> Table:
    """Initialize the table from a deduplicated snapshot whose rows are treated as older than any change."""
    initial_metadata = {
        "last_change_id": lit(None).cast("long"),
        "last_changed_at": lit(None).cast("timestamp_ntz"),
        "is_deleted": lit(False),
    }
    return table.replace(
        with_order_month(
            raw_orders.select(ORDER_COLUMNS).distinct().withColumns(initial_metadata)
        ),
        "order_month",
    )


def merge_changes(table: Table, changes: DataFrame) -> Table:
    """Apply inserts, updates and deletes in a single commit, rewriting only the affected month partitions."""
    if not table.exists():
        return table.replace(
            with_order_month(get_latest_changes(changes)), "order_month"
        )
    row_version = struct("last_changed_at", "last_change_id")
    applied_versions = (
        table.read()
        .filter(col("last_change_id").isNotNull())
        .select("order_id", row_version.alias("applied"))
    )
    joined_df = get_latest_changes(changes).join(applied_versions, "order_id", "left")
    newer_changes = joined_df.filter(
        col("applied").isNull() | (row_version > col("applied"))
    ).drop("applied")
    with materialized(table.spark, with_order_month(newer_changes)) as updates:
        return merge_into(table, updates, ["order_id"], "order_month")


def with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "order_month", truncate_to_month("order_purchase_timestamp")
    )
