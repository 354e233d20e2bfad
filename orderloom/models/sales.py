"""Measures and joins shared by the facts, marts and analyses.

Overlapping extracts can produce duplicate order rows, which are always identical. The line fact keeps them so that
data tests can detect them, and revenue counts a line once per copy of its order. All other models get the same
totals without join fan-out by deduplicating orders and weighting amounts by ``n_copies``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from orderloom.functions.dates import days_between, truncate_to_month
from orderloom.functions.money import MONEY_TYPE
from orderloom.models.staging import UNKNOWN_CATEGORY
from orderloom.models.statuses import filter_delivered
from orderloom.operators.joins import hot_keys, is_large, salted_join
from orderloom.sources.scratch import materialize


def line_value() -> Column:
    """Return a line's item price plus freight, or null if either is null."""
    return col("item_price") + col("freight_value")


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order, with its original row count in ``n_copies``."""
    attributes = (
        first(col_name).alias(col_name)
        for col_name in orders.columns
        if col_name not in ("order_id", "n_copies")
    )
    return orders.groupBy("order_id").agg(count("*").alias("n_copies"), *attributes)


def with_order_measures(orders: DataFrame) -> DataFrame:
    """Add the purchase month, the calendar days to delivery and the late delivery flag."""
    return orders.withColumns(
        {
            "order_month": truncate_to_month("order_purchase_ts"),
            "delivery_days": days_between(
                "order_purchase_ts", "order_delivered_customer_ts"
            ),
            "is_late_delivery": col("order_delivered_customer_ts")
            > col("order_estimated_delivery_ts"),
        }
    )


def with_account(
    orders: DataFrame, customers: DataFrame, hot_customer_ids: Collection[str] = ()
) -> DataFrame:
    """Left join orders to accounts, adding the unique customer ID and address (null when no account matches)."""
    return salted_join(orders, customers, "customer_id", hot_customer_ids, "left")


def with_person(
    orders: DataFrame, customers: DataFrame, hot_customer_ids: Collection[str] = ()
) -> DataFrame:
    """Like ``with_account``, but keep only orders with a non-null ``customer_unique_id``."""
    return salted_join(
        orders,
        customers.filter(col("customer_unique_id").isNotNull()),
        "customer_id",
        hot_customer_ids,
    )


def with_category(
    df: DataFrame, products: DataFrame, hot_product_ids: Collection[str] = ()
) -> DataFrame:
    """Add each row's product ``category``, defaulting to 'unknown' for null or unmatched product IDs."""
    categories = products.select(
        "product_id", col("category_english").alias("category")
    )
    return salted_join(df, categories, "product_id", hot_product_ids, "left").fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def categorize_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Apply ``with_category`` to stored order lines, handling skew from bestselling products."""
    if is_large(lines, "product_id"):
        # Spark greatly overestimates the size of a view with a join and would shuffle all lines even for a small catalog.
        products = materialize(products.select("product_id", "category_english"))
    return with_category(lines, products, hot_keys(lines, "product_id"))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null purchase timestamp."""
    return orders.filter(col("order_purchase_ts").isNotNull())


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return one row per delivered order, with its measures and ``n_copies``."""
    return with_order_measures(deduplicate_orders(filter_delivered(orders)))


def scale_by_copies(amount: Column | str) -> Column:
    """Multiply an amount by ``n_copies``, its order's row count before deduplication."""
    return (col(amount) if isinstance(amount, str) else amount) * col("n_copies")


def with_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Inner join lines to ``orders``, dropping unmatched lines and adding the category if ``products`` is given."""
    lines = items if products is None else categorize_lines(items, products)
    return salted_join(lines, orders, "order_id", hot_keys(items, "order_id"))


def with_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``order_value``, the sum of line values weighted by ``n_copies``. Orders without lines are dropped.

    Lines are aggregated before the join, so the join is one-to-one regardless of how many lines an order has.
    """
    order_totals = items.groupBy("order_id").agg(
        F.sum(line_value()).alias("order_value")
    )
    return order_totals.join(orders, "order_id").withColumn(
        "order_value", scale_by_copies("order_value").cast(MONEY_TYPE)
    )
