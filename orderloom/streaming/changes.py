"""Streaming jobs that consume the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import (
    MICROS_PER_HOUR,
    truncate_to_day,
    truncate_to_hour,
    micros_between,
    truncate_to_month,
)
from orderloom.incremental.orders import CHANGE_SEQUENCE_COLUMNS
from orderloom.models.sales import with_account
from orderloom.models.staging import ORDER_TIMESTAMPS
from orderloom.models.statuses import OPEN_STATUSES
from orderloom.quality.data_tests import (
    ACCEPTED_STATUS,
    DELIVERED_HAS_DATE,
    ERROR,
    PASS,
    WARN,
)
from orderloom.sources.merge import merge_into
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import Table, collect_partition_values
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.redeliveries import deduplicate_stream
from orderloom.streaming.runner import start, start_upserts

ORDER_STATES_TABLE = "live.order_states"
HOURLY_COUNTS_TABLE = "live.hourly_status_counts"
ALERTS_TABLE = "live.late_delivery_alerts"
CLEAN_CHANGES_TABLE = "clean.raw_order_changes"
QUARANTINED_CHANGES_TABLE = "quarantine.raw_order_changes"
TEST_COUNTS_TABLE = "quality.order_change_counts"


def track_order_states(
    warehouse: Warehouse, changes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest state of each changed order. Out-of-order changes are counted but never replace newer state."""
    is_not_deleted = ~col("is_deleted")
    state = struct(
        col("change_id").alias("last_change_id"),
        col("changed_at").alias("last_changed_at"),
        "is_deleted",
        when(is_not_deleted, col("order_status")).alias("order_status"),
        when(is_not_deleted, col("order_delivered_customer_date")).alias(
            "order_delivered_customer_ts"
        ),
    )
    orders = (
        deduplicate_stream(changes, ["change_id"])
        .groupBy("order_id")
        .agg(
            max_by(state, struct(*CHANGE_SEQUENCE_COLUMNS)).alias("latest"),
            F.min("changed_at").alias("first_changed_at"),
            count("*").alias("n_changes"),
        )
        .select("order_id", "latest.*", "first_changed_at", "n_changes")
    )
    table = warehouse.table(ORDER_STATES_TABLE)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        _upsert_by_day(table, batch_df, "first_changed_at", "last_changed_at")

    return start(table, orders, "update", upsert_batch, trigger_interval)


def count_hourly_statuses(
    warehouse: Warehouse, changes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count changes per event-time hour and status, along with how many arrived more than an hour late."""
    is_late_arrival = (
        micros_between(col("changed_at"), col("received_at")) > MICROS_PER_HOUR
    )
    key_columns = ["window_start", "is_deleted", "order_status"]
    counts = (
        deduplicate_stream(changes, ["change_id"])
        .withColumn("window_start", truncate_to_hour("changed_at"))
        .withColumn("order_status", when(~col("is_deleted"), col("order_status")))
        .groupBy(key_columns)
        .agg(
            count("*").alias("n_changes"),
            count_if(is_late_arrival).alias("n_late_arrivals"),
        )
        .withColumn("month", truncate_to_month("window_start"))
    )
    return start_upserts(
        warehouse.table(HOURLY_COUNTS_TABLE),
        counts,
        [*key_columns, "month"],
        "month",
        trigger_interval,
    )


def alert_on_late_deliveries(
    warehouse: Warehouse,
    changes: DataFrame,
    customers: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert one alert per order, from the earliest change showing it delivered or open after its estimated delivery.

    Accounts are joined per micro-batch, where Spark can split the join if it is skewed by one account's orders.
    """
    estimated_at = col("order_estimated_delivery_date")
    delivered_at = col("order_delivered_customer_date")
    is_overdue = (
        delivered_at.isNull()
        & col("order_status").isin(*OPEN_STATUSES)
        & (col("changed_at") > estimated_at)
    )
    alert = struct(
        "change_id",
        when(is_overdue, "overdue").otherwise("delivered_late").alias("alert_kind"),
        col("changed_at").alias("alerted_at"),
        estimated_at.alias("order_estimated_delivery_ts"),
        "customer_id",
    )
    alerts = (
        changes.filter(
            ~col("is_deleted") & ((delivered_at > estimated_at) | is_overdue)
        )
        .groupBy("order_id")
        .agg(
            min_by(alert, struct(*CHANGE_SEQUENCE_COLUMNS)).alias("earliest"),
            F.max("changed_at").alias("last_seen_at"),
        )
        .select("order_id", "earliest.*", "last_seen_at")
    )
    columns = [*alerts.drop("customer_id").columns, "customer_state"]
    table = warehouse.table(ALERTS_TABLE)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(table.spark, batch_df) as batch_alerts:
            accounts = customers.join(batch_alerts, "customer_id", "left_semi")
            _upsert_by_day(
                table,
                with_account(batch_alerts, accounts).select(columns),
                "alerted_at",
                "last_seen_at",
            )

    return start(table, alerts, "update", upsert_batch, trigger_interval)


def monitor_change_quality(
    warehouse: Warehouse, changes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Run the order data tests on each change, routing errors to quarantine and all other rows to a clean table.

    Deletes have no order payload and are not tested. Failures are counted per batch and day received.
    """
    tests = {
        "null_status": "order_status IS NULL",
        "bad_status": ACCEPTED_STATUS.offends,
        "delivered_without_date": DELIVERED_HAS_DATE.offends,
    }
    failed_test = when(
        ~col("is_deleted"),
        coalesce(*(when(expr(test), name) for name, test in tests.items())),
    )
    staging_columns = {staged: col(raw) for raw, staged in ORDER_TIMESTAMPS.items()}
    validated = changes.withColumns(staging_columns).select(
        *changes.columns, failed_test.alias("finding")
    )
    is_error = col("finding").isin("null_status", "bad_status")
    destination = when(is_error, QUARANTINED_CHANGES_TABLE).otherwise(
        CLEAN_CHANGES_TABLE
    )
    columns_by_table = {
        CLEAN_CHANGES_TABLE: changes.columns,
        QUARANTINED_CHANGES_TABLE: validated.columns,
    }
    counts_table = warehouse.table(TEST_COUNTS_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = warehouse.distribute(
            batch_df, destination, columns_by_table, batch_id
        )
        daily_counts = written_df.groupBy(
            truncate_to_day("received_at").alias("received_day")
        ).agg(
            count("*").alias("n_rows"),
            count_if("is_deleted").alias("n_deletes"),
            *(count_if(col("finding") == name).alias(f"n_{name}") for name in tests),
        )
        counts_table.append(daily_counts, batch_id)

    return start(counts_table, validated, "append", process_batch, trigger_interval)


def change_quality_by_day(warehouse: Warehouse) -> DataFrame:
    """Summarize the results of ``monitor_change_quality`` by day received."""
    batch_counts = warehouse.read(TEST_COUNTS_TABLE)
    daily_counts = batch_counts.groupBy("received_day").agg(
        *(F.sum(name).alias(name) for name in batch_counts.columns[1:])
    )
    has_errors = col("n_null_status") + col("n_bad_status") > 0
    has_warnings = col("n_delivered_without_date") > 0
    return daily_counts.withColumn(
        "status", when(has_errors, ERROR).when(has_warnings, WARN).otherwise(PASS)
    )


def _upsert_by_day(
    table: Table, orders: DataFrame, first_ts_column: str, last_ts_column: str
) -> None:
    """Upsert orders into a table partitioned by the day of each order's first change.

    Late data can only move that day earlier, so an order's existing row is always in a partition between its first
    and last change. Only those partitions are read.
    """
    with materialized(
        table.spark, orders.withColumn("day", truncate_to_day(first_ts_column))
    ) as updates:
        date_ranges = updates.select(
            "day", truncate_to_day(last_ts_column).alias("last_day")
        ).distinct()
        days = collect_partition_values(
            date_ranges.select(explode(sequence("day", "last_day")).alias("day")), "day"
        )
        merge_into(table, updates, ["order_id"], "day", within=days)
