"""Entry points that publish one model to a new warehouse from the Parquet tables in ``data_dir`` and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_to_double
from orderloom.models import dimensions, facts, marts, registry, staging
from orderloom.models.sales import delivered_orders, with_order_value
from orderloom.models.staging import StagingModels, StagingView
from orderloom.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order rows, with the five lifecycle timestamps renamed for staging."""
    return _publish_view(Warehouse.fresh(spark), data_dir, staging.ORDERS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order lines, with amounts cast to decimal."""
    return _publish_view(Warehouse.fresh(spark), data_dir, staging.ORDER_ITEMS)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer accounts, with the state in upper case."""
    return _publish_view(Warehouse.fresh(spark), data_dir, staging.CUSTOMERS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with their English category name, falling back to the original name, then 'unknown'."""
    return _publish_view(Warehouse.fresh(spark), data_dir, staging.PRODUCTS)


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paid order, with the total paid, maximum installments and type of the largest payment."""
    return cast_to_double(
        _publish_view(Warehouse.fresh(spark), data_dir, staging.PAYMENTS),
        "total_payment_value",
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension table from its staging view."""
    warehouse = Warehouse.fresh(spark)
    products = _publish_view(warehouse, data_dir, staging.PRODUCTS)
    return warehouse.replace(
        "marts.dim_products", dimensions.product_dimension(products)
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unique customer, with their most common location and account count."""
    return _build_table(spark, data_dir, "dim_customers")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calendar day from the first purchase to the last."""
    return _build_table(spark, data_dir, "dim_date")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table, partitioned by purchase month."""
    return cast_to_double(
        _build_table(spark, data_dir, "fct_order_items"), "order_total_payment_value"
    )


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table, partitioned by purchase month."""
    staged = StagingModels(spark, data_dir)
    orders = facts.order_fact(
        staged.items, staged.orders, staged.payments, staged.customers
    )
    return Warehouse.fresh(spark).replace(
        "marts.fct_orders", orders, partition_by="order_month"
    )


def fct_seller_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its sellers, exact to the cent."""
    staged = StagingModels(spark, data_dir)
    allocations = facts.seller_payment_fact(staged.items, staged.payments)
    return Warehouse.fresh(spark).replace("marts.fct_seller_payments", allocations)


def mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order count, revenue including freight and average order value per purchase month."""
    return cast_to_double(
        _build_table(spark, data_dir, "mart_monthly_revenue"),
        "total_revenue",
        "avg_order_value",
    )


def mart_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered item and order counts, revenue excluding freight and average price per category."""
    return cast_to_double(
        _build_table(spark, data_dir, "mart_category_performance"),
        "total_revenue",
        "avg_item_price",
    )


def mart_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delivery days and the percentage of late orders per customer state."""
    return cast_to_double(
        _build_table(spark, data_dir, "mart_delivery_performance"),
        "avg_delivery_days",
        "pct_late_deliveries",
    )


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's contribution to the monthly revenue mart, for drilling down into a month."""
    staged = StagingModels(spark, data_dir)
    order_totals = with_order_value(delivered_orders(staged.orders), staged.items)
    return order_totals.select("order_id", "order_month", "n_copies", "order_value")


def order_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery days and late flag of each order in the delivery mart, for drilling down into a state."""
    staged = StagingModels(spark, data_dir)
    return marts.timed_deliveries(staged.orders, staged.items, staged.customers)


def customer_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account counts per customer, state and city that determine locations in the customer dimension."""
    return dimensions.location_counts(StagingModels(spark, data_dir).customers)


def _publish_view(warehouse: Warehouse, data_dir: str, view: StagingView) -> DataFrame:
    return view.publish(warehouse.link_raw_tables(data_dir, view.sources))


def _build_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return registry.build_warehouse_with(spark, data_dir, name).read(f"marts.{name}")
