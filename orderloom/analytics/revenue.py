"""Revenue from delivered orders, aggregated over time and across dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, first, grouping

from orderloom.functions.dates import (
    truncate_to_day,
    is_weekend,
    month_index,
    weekday_from_sunday,
)
from orderloom.functions.money import MONEY_TYPE, zero_if_null, ratio, total
from orderloom.models.dimensions import customer_dimension, purchase_days
from orderloom.models.sales import (
    categorize_lines,
    filter_dated_orders,
    delivered_orders,
    line_value,
    scale_by_copies,
    with_account,
    with_category,
    with_lines,
    with_order_value,
)
from orderloom.operators.joins import lookup_join


def compute_revenue_by_weekday(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate items, customers and revenue by home state, category and day of week.

    The home state comes from the customer dimension, not from the account that placed the order.
    """
    home_states = customer_dimension(customers).select(
        "customer_unique_id", col("customer_state").alias("home_state")
    )
    enriched_orders = lookup_join(
        with_account(delivered_orders(orders), customers),
        home_states,
        "customer_unique_id",
        "left",
    )
    weekday = weekday_from_sunday(truncate_to_day("order_purchase_ts"))
    return (
        with_lines(enriched_orders.withColumn("day_of_week", weekday), items, products)
        .groupBy("home_state", "category", "day_of_week")
        .agg(
            is_weekend(col("day_of_week")).alias("is_weekend"),
            F.sum("n_copies").alias("n_items_sold"),
            count_distinct("customer_unique_id").alias("n_customers"),
            total(scale_by_copies("item_price")).alias("item_revenue"),
        )
    )


def build_revenue_cube(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of item counts, exact order counts and revenue over month, state and category.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category.
    An order has one month and one state, so order counts are additive across those, but not across categories.
    Lines are therefore aggregated twice (per order, with and without category) instead of eight times with a
    distinct count.
    """
    measures = ("n_items_sold", "item_revenue", "total_revenue")
    per_order = (
        categorize_lines(items, products)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            grouping("category").alias("without_category"),
            count("*").alias("n_items_sold"),
            F.sum("item_price").alias("item_revenue"),
            F.sum(line_value()).alias("total_revenue"),
        )
    )
    base_aggregates = (
        lookup_join(
            per_order, with_account(delivered_orders(orders), customers), "order_id"
        )
        .groupBy("order_month", "customer_state", "category", "without_category")
        .agg(
            count("*").alias("n_orders"),
            *(F.sum(scale_by_copies(name)).alias(name) for name in measures),
        )
    )
    additive_sets = (
        ["order_month", "customer_state"],
        ["order_month"],
        ["customer_state"],
        [],
    )
    grouping_sets = [
        [*dimensions, "category", "without_category"] for dimensions in additive_sets
    ]
    grouping_level = (
        grouping("order_month") * 4
        + grouping("customer_state") * 2
        + col("without_category")
    )
    cube = base_aggregates.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grouping_level.cast("int").alias("grouping_level"),
        F.sum("n_items_sold").alias("n_items_sold"),
        F.sum("n_orders").alias("n_orders"),
        total("item_revenue").alias("item_revenue"),
        total("total_revenue").alias("total_revenue"),
    )
    return cube.select(
        "grouping_level", *cube.drop("grouping_level", "without_category").columns
    )


def compute_daily_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute orders and revenue for every day of the purchase period, with rolling and cumulative metrics."""
    per_day = (
        with_order_value(delivered_orders(filter_dated_orders(orders)), items)
        .groupBy(truncate_to_day("order_purchase_ts").alias("date_day"))
        .agg(count("*").alias("n_orders"), F.sum("order_value").alias("revenue"))
    )
    daily_revenue = purchase_days(orders).join(per_day, "date_day", "left")
    daily_revenue = daily_revenue.fillna({"n_orders": 0}).withColumn(
        "revenue", zero_if_null("revenue")
    )
    # Unpartitioned windows are safe here: there is one row per calendar day, regardless of order volume.
    date_window = Window.orderBy("date_day")
    window_7d = date_window.rowsBetween(-6, 0)
    window_28d = date_window.rowsBetween(-27, 0)
    return daily_revenue.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(window_7d).cast(MONEY_TYPE),
            "avg_revenue_28d": ratio(
                F.sum("revenue").over(window_28d), count("*").over(window_28d)
            ),
            "cumulative_revenue": F.sum("revenue").over(date_window).cast(MONEY_TYPE),
        }
    )


def compute_category_growth(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each category's monthly revenue, revenue share, and month-over-month and year-over-year growth."""
    lines = with_lines(
        delivered_orders(filter_dated_orders(orders)),
        items.filter(col("item_price").isNotNull()),
    )
    per_product = lines.groupBy("product_id", "order_month").agg(
        F.sum(scale_by_copies("item_price")).alias("item_revenue")
    )
    monthly_revenue = (
        with_category(per_product, products)
        .groupBy("category", "order_month")
        .agg(total("item_revenue").alias("item_revenue"))
    )
    revenue = col("item_revenue")
    category_window = Window.partitionBy("category").orderBy(month_index("order_month"))

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = first(revenue).over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(revenue - prior_revenue, prior_revenue)

    return monthly_revenue.withColumns(
        {
            "month_share": ratio(
                revenue, F.sum(revenue).over(Window.partitionBy("order_month"))
            ),
            "growth_mom": compute_growth(1),
            "growth_yoy": compute_growth(12),
        }
    )


def compute_payment_mix(orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Compute the monthly payment mix of delivered orders. An order counts once under each payment type it used."""
    per_order = raw_payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("n_payments"),
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("n_with_installments"),
    )
    payment_total = F.sum("paid")
    return (
        lookup_join(per_order, delivered_orders(orders), "order_id")
        .groupBy("order_month", "payment_type")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            count("*").alias("n_orders"),
            payment_total.cast(MONEY_TYPE).alias("payment_total"),
            ratio(
                payment_total,
                F.sum(payment_total).over(Window.partitionBy("order_month")),
            ).alias("month_share"),
            ratio(F.sum("installments"), F.sum("n_with_installments")).alias(
                "avg_installments"
            ),
        )
    )
