"""Type 2 slowly changing dimensions (SCD2) for order status and customer location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom.models.sales import filter_dated_orders, with_person
from orderloom.operators.frames import latest_per_key, union_all
from orderloom.operators.joins import hot_keys
from orderloom.operators.runs import state_intervals


def build_order_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each order's status history as validity intervals. A deletion leaves a gap.

    The snapshot status is the first version and has a null ``valid_from``. Changes to an order with the same
    timestamp are deduplicated, keeping the highest ``change_id``.
    """
    status_records = union_all(
        [
            changes.select(
                "order_id", "changed_at", "change_id", "is_deleted", "order_status"
            ),
            orders.select("order_id", lit(False).alias("is_deleted"), "order_status"),
        ]
    )
    events = latest_per_key(status_records, ["order_id", "changed_at"], ["change_id"])
    return state_intervals(
        events, "order_id", "changed_at", ["order_status"], col("is_deleted")
    ).drop("n_events")


def build_customer_location_history(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build each customer's order location history as validity intervals.

    Returning to an earlier location starts a new version. A customer's orders with the same timestamp are
    deduplicated, keeping the highest ``order_id``.
    """
    key_col = "customer_unique_id"
    timestamp_col = "order_purchase_ts"
    location_cols = ["customer_state", "customer_city"]
    purchases = with_person(
        filter_dated_orders(orders), customers, hot_keys(orders, "customer_id")
    )
    events = latest_per_key(
        purchases.select(key_col, timestamp_col, "order_id", *location_cols),
        [key_col, timestamp_col],
        ["order_id"],
    )
    return state_intervals(
        events, key_col, timestamp_col, location_cols
    ).withColumnRenamed("n_events", "n_orders")
