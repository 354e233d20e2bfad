"""Incremental updates to the monthly revenue mart from a stream of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import total
from orderloom.incremental.restatement import month_partition_filter
from orderloom.models.marts import with_average_order_value
from orderloom.models.sales import delivered_orders, with_order_value
from orderloom.operators.frames import union_all
from orderloom.operators.joins import hot_keys, salted_join
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import collect_partition_values
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import start

COUNTED_ORDERS_TABLE = "live.counted_orders"
MONTHLY_REVENUE_TABLE = "live.monthly_revenue"
_ORDER_KEY = ["order_id", "order_month"]


def track_monthly_revenue(
    warehouse: Warehouse,
    items: DataFrame,
    orders: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch of ``items`` to the revenue totals by order month. ``orders`` is a static table.

    Streaming aggregations do not support exact distinct counts, so orders already counted are tracked in a table.
    That table and ``orders`` are filtered to the batch's keys on read, and neither is shuffled for a small batch.
    The mart records the last committed batch ID so that a replayed batch does not double-count revenue.
    """
    counted_table = warehouse.table(COUNTED_ORDERS_TABLE)
    mart = warehouse.table(MONTHLY_REVENUE_TABLE)
    hot_order_ids = hot_keys(orders, "order_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mart.notes().get("batch_id") == batch_id:
            return
        with Scratch(warehouse.spark) as scratch:
            batch_items = scratch.store(batch_df)
            batch_orders = salted_join(
                orders,
                batch_items.select("order_id").distinct(),
                "order_id",
                hot_order_ids,
                "left_semi",
            )
            deltas = scratch.store(
                with_order_value(delivered_orders(batch_orders), batch_items).select(
                    *_ORDER_KEY, "order_value"
                )
            )
            new_orders = deltas.select(_ORDER_KEY)
            if batch_id:
                seen_orders = counted_table.read_batches(range(batch_id)).filter(
                    month_partition_filter(
                        collect_partition_values(deltas, "order_month")
                    )
                )
                new_orders = new_orders.join(
                    seen_orders.join(deltas, "order_id", "left_semi"),
                    "order_id",
                    "left_anti",
                )
            new_orders = counted_table.append(
                new_orders.sortWithinPartitions("order_month"), batch_id
            ).read_batches([batch_id])
            increments = [
                new_orders.withColumn("n_orders", lit(1)),
                deltas.withColumnRenamed("order_value", "total_revenue"),
            ]
            by_month = union_all(
                [*increments, mart.read()] if batch_id else increments
            ).groupBy("order_month")
            totals = by_month.agg(
                F.sum("n_orders").alias("n_orders"),
                total("total_revenue").alias("total_revenue"),
            )
            mart.replace(with_average_order_value(totals), batch_id=batch_id)

    return start(
        mart,
        items.select("order_id", "item_price", "freight_value"),
        "append",
        process_batch,
        trigger_interval,
    )
