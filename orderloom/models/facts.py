"""The fact tables, at line, order and seller grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, struct, when

from orderloom.functions.money import CENT, MONEY_TYPE, total, integer_divide
from orderloom.models.sales import (
    deduplicate_orders,
    line_value,
    with_account,
    with_lines,
    with_order_measures,
)
from orderloom.operators.frames import explode_range, union_all
from orderloom.operators.joins import hot_keys, lookup_join
from orderloom.sources.scratch import materialize

LINE_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "order_status",
    "order_purchase_ts",
    "order_delivered_customer_ts",
    "order_estimated_delivery_ts",
    "order_month",
    "item_price",
    "freight_value",
    "item_total_value",
    "order_total_payment_value",
    "primary_payment_type",
    "max_installments",
    "delivery_days",
    "is_late_delivery",
)


def line_fact(
    items: DataFrame, orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the main fact table: order lines with their order, customer, payment summary and delivery measures.

    Accounts are joined first so that the order, payment and line joins can share one partitioning by ``order_id``.
    ``order_total_payment_value`` repeats on each line of an order and must not be summed.
    """
    order_payments = payments.withColumnRenamed(
        "total_payment_value", "order_total_payment_value"
    )

    def build_order_lines(order_rows: DataFrame) -> DataFrame:
        order_headers = with_account(
            order_rows, customers, hot_keys(orders, "customer_id")
        ).join(order_payments, "order_id", "left")
        return with_lines(with_order_measures(order_headers), items).withColumn(
            "item_total_value", line_value()
        )

    if hot_keys(orders, "order_id"):
        # Avoid skew from heavily duplicated orders: join each distinct row once, then re-expand across many tasks.
        distinct_orders = orders.groupBy(orders.drop("n_copies").columns).agg(
            count("*").alias("n_copies")
        )
        return explode_range(
            build_order_lines(distinct_orders), col("n_copies"), "copy"
        ).select(*LINE_FACT_COLUMNS)
    return build_order_lines(orders).select(*LINE_FACT_COLUMNS)


def order_fact(
    items: DataFrame, orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order, so that order values and payments can be summed without double counting."""
    joined = (
        deduplicate_orders(orders)
        .join(_aggregate_order_items(items), "order_id", "left")
        .join(payments, "order_id", "left")
    )
    return with_order_measures(with_account(joined, customers)).select(
        "order_id",
        "order_status",
        "order_month",
        "customer_unique_id",
        "customer_state",
        *(
            coalesce(col_name, lit(0)).alias(col_name)
            for col_name in ("n_lines", "n_products", "n_sellers")
        ),
        "order_value",
        col("total_payment_value").cast(MONEY_TYPE),
        "delivery_days",
        "is_late_delivery",
    )


def seller_payment_fact(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payments to its sellers in proportion to line value, making them additive.

    Allocations are truncated to whole cents and the largest seller receives the remainder, so they sum exactly to
    the amount paid. Only lines with a positive value are included. Payments for an order with no such line go in a
    row with null ``seller_id`` and ``seller_value``, so the table reconciles with total payments.
    """
    positive_lines = items.filter(line_value() > 0)
    seller_totals = positive_lines.groupBy("order_id", "seller_id").agg(
        total(line_value()).alias("seller_value")
    )
    order_totals = positive_lines.groupBy("order_id").agg(
        total(line_value()).alias("order_value")
    )
    order_payments = payments.select(
        "order_id", col("total_payment_value").alias("paid")
    ).dropna()
    allocated_cents = integer_divide(
        col("paid") * col("seller_value") * 100, col("order_value")
    )
    allocated = lookup_join(
        seller_totals, order_totals.join(order_payments, "order_id"), "order_id"
    ).withColumn("share", allocated_cents * lit(CENT))
    unallocated = order_payments.join(order_totals, "order_id", "left_anti").withColumn(
        "share", col("paid")
    )
    allocations = materialize(union_all([allocated, unallocated]))

    sort_key = struct("seller_value", "seller_id")
    remainders = allocations.groupBy("order_id").agg(
        F.max(sort_key).alias("largest"),
        (F.max("paid") - F.sum("share")).alias("leftover"),
    )
    seller_payment = col("share") + when(
        sort_key == col("largest"), col("leftover")
    ).otherwise(0)
    return lookup_join(allocations, remainders, "order_id").select(
        "order_id",
        "seller_id",
        "seller_value",
        seller_payment.cast(MONEY_TYPE).alias("seller_payment"),
    )


def _aggregate_order_items(items: DataFrame) -> DataFrame:
    """Compute each order's line count, distinct product and seller counts, and total value.

    Combining two distinct counts with plain sums would shuffle three rows per line, so the sums are computed in
    the product grouping set instead.
    """
    is_product_group = grouping("product_id") == 0
    grouping_sets = [["order_id", "product_id"], ["order_id", "seller_id"]]
    partial_aggs = items.groupingSets(
        grouping_sets, "order_id", "product_id", "seller_id"
    ).agg(
        when(is_product_group, count("*")).alias("n_lines"),
        when(is_product_group, F.sum(line_value())).alias("value"),
    )
    return partial_aggs.groupBy("order_id").agg(
        F.sum("n_lines").alias("n_lines"),
        count("product_id").alias("n_products"),
        count("seller_id").alias("n_sellers"),
        total("value").alias("order_value"),
    )
