"""Incremental jobs over the Parquet tables in ``data_dir``. Each writes an initial state, updates it and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_to_double
from orderloom.incremental import customers, history, orders, restatement
from orderloom.models import facts
from orderloom.models.sales import deduplicate_orders
from orderloom.models.staging import StagingModels
from orderloom.quality.comparison import compare_tables
from orderloom.sources.warehouse import Warehouse


def orders_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the orders snapshot and return each order with its last applied change ID."""
    staged = StagingModels(spark, data_dir)
    table = orders.write_snapshot(
        Warehouse.fresh(spark).table(orders.ORDERS_TABLE), staged.raw("raw_orders")
    )
    merged = orders.merge_changes(table, staged.raw("raw_order_changes")).read()
    return orders.exclude_deleted(merged).select(
        *orders.ORDER_COLUMNS, "last_change_id"
    )


def orders_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the orders and count the values populated, nulled or changed in each column."""
    staged = StagingModels(spark, data_dir)
    table = orders.write_snapshot(
        Warehouse.fresh(spark).table(orders.ORDERS_TABLE), staged.raw("raw_orders")
    )
    before = table.read().select(orders.ORDER_COLUMNS)
    after = orders.exclude_deleted(
        orders.merge_changes(table, staged.raw("raw_order_changes")).read()
    )
    return compare_tables(before, after, ["order_id"])


def fct_order_items_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table from the snapshot, then update it incrementally from the change feed."""
    staged = StagingModels(spark, data_dir)
    snapshot = facts.line_fact(
        staged.items,
        deduplicate_orders(staged.orders),
        staged.payments,
        staged.customers,
    )
    fact = (
        Warehouse.fresh(spark)
        .table("marts.fct_order_items")
        .replace(snapshot, "order_month")
    )
    changed_orders = orders.get_latest_changes(staged.raw("raw_order_changes"))
    restatement.update_line_fact(
        fact, changed_orders, staged.items, staged.payments, staged.customers
    )
    return cast_to_double(fact.read(), "order_total_payment_value")


def mart_monthly_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly mart before and after applying the change feed, flagging restated months."""
    staged = StagingModels(spark, data_dir)
    mart = Warehouse.fresh(spark).table("marts.mart_monthly_revenue")
    before = mart.replace(
        restatement.compute_monthly_revenue(staged.orders, staged.items)
    ).read()
    changed_orders = orders.get_latest_changes(staged.raw("raw_order_changes"))
    after = restatement.update_monthly_mart(
        mart, changed_orders, staged.orders, staged.items
    ).read()
    return restatement.compare_months(before, after)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history to the marts schema as validity intervals (SCD Type 2)."""
    staged = StagingModels(spark, data_dir)
    intervals = history.build_order_status_history(
        staged.orders, staged.raw("raw_order_changes")
    )
    return Warehouse.fresh(spark).replace("marts.order_status_history", intervals)


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each unique customer's location history to the marts schema as validity intervals (SCD Type 2)."""
    staged = StagingModels(spark, data_dir)
    intervals = history.build_customer_location_history(staged.orders, staged.customers)
    return Warehouse.fresh(spark).replace("marts.dim_customers_history", intervals)


def landed_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed customer records and return the customer table with each row's upsert outcome."""
    staged = StagingModels(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.table(customers.CUSTOMERS_TABLE).replace(staged.raw("raw_customers"))
    return customers.upsert_customers(warehouse, staged.raw("landed_records"))
