"""The three reporting marts.

Each mart has one definition and two entry points: from the stored line fact, as in a warehouse build, or directly
from staging when only the mart is needed. Pre-aggregating to order grain gives exact order counts and also
distributes a skewed month, state or category across all tasks. Monetary values stay decimal, so that
downstream totals are exact at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from orderloom.functions.money import rounded_ratio, total
from orderloom.models.sales import (
    categorize_lines,
    delivered_orders,
    scale_by_copies,
    with_account,
    with_lines,
    with_order_value,
)
from orderloom.models.staging import StagingModels
from orderloom.models.statuses import filter_delivered


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue including freight and average order value per purchase month.

    Expects one row per order, with an ``order_value`` column.
    """
    monthly_totals = orders.groupBy("order_month").agg(
        count("order_id").alias("n_orders"), total("order_value").alias("total_revenue")
    )
    return with_average_order_value(monthly_totals)


def with_average_order_value(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.withColumn(
        "avg_order_value", rounded_ratio(col("total_revenue"), col("n_orders"), 2)
    )


def monthly_revenue_from_fact(fact: DataFrame) -> DataFrame:
    orders = (
        filter_delivered(fact)
        .groupBy("order_id", "order_month")
        .agg(F.sum("item_total_value").alias("order_value"))
    )
    return monthly_revenue(orders)


def monthly_revenue_from_staging(staged: StagingModels) -> DataFrame:
    return monthly_revenue(
        with_order_value(delivered_orders(staged.orders), staged.items)
    )


def category_sums(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the category mart's additive measures per category and order. ``lines`` must include ``n_copies``."""
    return lines.groupBy(*group_cols, "category", "order_id").agg(
        F.sum("n_copies").alias("n_lines"),
        F.sum(when(col("item_price").isNotNull(), col("n_copies"))).alias("n_priced"),
        F.sum(scale_by_copies("item_price")).alias("revenue"),
        col("order_id").isNotNull().cast("long").alias("n_orders"),
    )


def category_sums_from_fact(
    fact: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    return category_sums(
        categorize_lines(filter_delivered(fact), products).withColumn(
            "n_copies", lit(1)
        ),
        *group_cols,
    )


def category_performance(partial_aggs: DataFrame) -> DataFrame:
    """Compute items sold, order count, revenue excluding freight and average price per category."""
    return partial_aggs.groupBy("category").agg(
        F.sum("n_lines").alias("n_items_sold"),
        F.sum("n_orders").alias("n_orders"),
        total("revenue").alias("total_revenue"),
        rounded_ratio(F.sum("revenue"), F.sum("n_priced"), 2).alias("avg_item_price"),
    )


def category_performance_from_fact(fact: DataFrame, products: DataFrame) -> DataFrame:
    return category_performance(category_sums_from_fact(fact, products))


def category_performance_from_staging(staged: StagingModels) -> DataFrame:
    lines = with_lines(delivered_orders(staged.orders), staged.items, staged.products)
    return category_performance(category_sums(lines))


def delivery_sums(deliveries: DataFrame) -> DataFrame:
    """Compute the delivery mart's additive measures from one row per order.

    Orders without an estimated delivery date count as on time.
    """
    is_late = coalesce("is_late_delivery", lit(False))
    return deliveries.withColumns(
        {"n_orders": lit(1), "n_late": is_late.cast("long")}
    ).drop("is_late_delivery")


def delivery_sums_from_fact(fact: DataFrame, *group_cols: str) -> DataFrame:
    return delivery_sums(
        _select_timed_deliveries(filter_delivered(fact), *group_cols).distinct()
    )


def delivery_performance(partial_aggs: DataFrame) -> DataFrame:
    """Compute average delivery days and the percentage of late deliveries per state."""
    n_orders = F.sum("n_orders")
    return partial_aggs.groupBy("customer_state").agg(
        n_orders.alias("n_orders"),
        rounded_ratio(F.sum("delivery_days"), n_orders, 1).alias("avg_delivery_days"),
        rounded_ratio(F.sum("n_late") * 100, n_orders, 2).alias("pct_late_deliveries"),
    )


def delivery_performance_from_fact(fact: DataFrame) -> DataFrame:
    return delivery_performance(delivery_sums_from_fact(fact))


def delivery_performance_from_staging(staged: StagingModels) -> DataFrame:
    return delivery_performance(
        delivery_sums(timed_deliveries(staged.orders, staged.items, staged.customers))
    )


def timed_deliveries(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the delivery mart's input: one row per delivered order that has lines and a known delivery time."""
    orders_with_items = delivered_orders(orders).join(
        items.select("order_id").distinct(), "order_id", "left_semi"
    )
    return _select_timed_deliveries(with_account(orders_with_items, customers))


def _select_timed_deliveries(df: DataFrame, *extra_cols: str) -> DataFrame:
    deliveries = df.filter(col("delivery_days").isNotNull())
    return deliveries.select(
        *extra_cols, "order_id", "customer_state", "delivery_days", "is_late_delivery"
    )
