"""Fit each state's freight tariff as a base fee plus a rate per kilogram."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from orderloom.functions.money import ratio
from orderloom.models.sales import delivered_orders, scale_by_copies, with_account
from orderloom.operators.joins import hot_keys, salted_join

_GRAMS_PER_KG, _CENTS = 1000, 100


def freight_tariffs(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of freight on weight per state, over delivered lines where both are positive.

    Simple linear regression needs only six sums, so all states are fitted in one aggregation. The sums are exact (in
    grams and cents), which distinguishes a state with constant weights from one whose weights barely differ.
    """
    product_weights = products.filter(col("product_weight_g") > 0).select(
        "product_id", col("product_weight_g").cast("decimal(10,0)").alias("x")
    )
    freight = col("freight_value")
    items_with_freight = items.filter(freight > 0).withColumn(
        "y", (freight * _CENTS).cast("decimal(10,0)")
    )
    items_with_weight = salted_join(
        items_with_freight, product_weights, "product_id", hot_keys(items, "product_id")
    )
    orders_with_state = with_account(delivered_orders(orders), customers)
    order_lines = salted_join(
        items_with_weight, orders_with_state, "order_id", hot_keys(items, "order_id")
    )
    x = col("x")
    y = col("y")
    n = F.sum("n_copies")

    def scaled_covariance(left: Column, right: Column) -> Column:
        exact_value = n * F.sum(scale_by_copies(left * right)) - F.sum(
            scale_by_copies(left)
        ) * F.sum(scale_by_copies(right))
        return exact_value.cast("double")

    slope = try_divide(scaled_covariance(x, y), scaled_covariance(x, x))
    intercept = ratio(F.sum(scale_by_copies(y)), n) - slope * ratio(
        F.sum(scale_by_copies(x)), n
    )
    return order_lines.groupBy("customer_state").agg(
        n.alias("n_lines"),
        (intercept / _CENTS).alias("base_fee"),
        (slope * (_GRAMS_PER_KG / _CENTS)).alias("rate_per_kg"),
        (slope * try_divide(scaled_covariance(x, y), scaled_covariance(y, y))).alias(
            "r_squared"
        ),
    )
