"""Sorted data feeds for charts and dashboard tables.

Feeds read the materialized marts, which have one row per month, category or state, so an unpartitioned
window is cheap regardless of the size of the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_last, row_number

from orderloom.functions.money import cast_to_double
from orderloom.sources.warehouse import Warehouse


def monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue, order count and average order value by month, in ascending order with the null month last."""
    monthly_df = warehouse.read("marts.mart_monthly_revenue")
    series_df = monthly_df.select(
        "order_month", "total_revenue", "n_orders", "avg_order_value"
    )
    return cast_to_double(
        _with_sort_position(series_df, asc_nulls_last("order_month")),
        "total_revenue",
        "avg_order_value",
    )


def top_categories(warehouse: Warehouse, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` categories by revenue, breaking ties by category name in ascending order."""
    sort_cols = (desc_nulls_last("total_revenue"), asc("category"))
    top_categories_df = (
        warehouse.read("marts.mart_category_performance")
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return cast_to_double(
        _with_sort_position(top_categories_df, *sort_cols),
        "total_revenue",
        "avg_item_price",
    )


def delivery_by_state(warehouse: Warehouse) -> DataFrame:
    """Return average delivery time and late delivery rate by state, sorted by descending order count."""
    delivery_df = warehouse.read("marts.mart_delivery_performance")
    ranked_df = _with_sort_position(
        delivery_df, desc("n_orders"), asc_nulls_last("customer_state")
    )
    return cast_to_double(ranked_df, "avg_delivery_days", "pct_late_deliveries")


def _with_sort_position(df: DataFrame, *sort_cols: Column) -> DataFrame:
    position = row_number().over(Window.orderBy(*sort_cols))
    return df.select(position.alias("sort_position"), "*").orderBy("sort_position")
