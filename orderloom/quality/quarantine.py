"""Quarantine the raw rows that would block a build.

Valid rows go unchanged to the ``clean`` schema, and invalid rows go to the ``quarantine`` schema with a reason.
Parent tables are validated first, so that the children of a quarantined row are quarantined as orphans.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    row_number,
    when,
)

from orderloom.models.statuses import ACCEPTED_STATUSES
from orderloom.operators.frames import explode_range, union_all
from orderloom.operators.joins import hot_keys, salted_join
from orderloom.session import run_concurrently
from orderloom.sources.merge import merge_into
from orderloom.sources.scratch import Scratch
from orderloom.sources.warehouse import Warehouse

CLEAN_SCHEMA = "clean"
VALIDATED_TABLES = ("raw_customers", "raw_orders", "raw_order_items", "raw_payments")
REASON_COLUMN = "quarantine_reason"


def quarantine_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Validate the four raw tables, overwrite their clean and quarantine tables, and count rows by table and outcome."""

    def split_and_write(name: str, validated: DataFrame) -> DataFrame:
        columns = warehouse.read(f"raw.{name}").columns
        clean_table = f"{CLEAN_SCHEMA}.{name}"
        quarantine_table = f"quarantine.{name}"
        destination = when(col(REASON_COLUMN).isNull(), clean_table).otherwise(
            quarantine_table
        )
        columns_by_table = {
            clean_table: columns,
            quarantine_table: [*columns, REASON_COLUMN],
        }
        written = warehouse.distribute(
            validated.select(*columns, REASON_COLUMN), destination, columns_by_table
        )
        return written.select(
            lit(name).alias("table_name"),
            coalesce(REASON_COLUMN, lit("kept")).alias("outcome"),
        )

    def split_child_table(name: str) -> DataFrame:
        validate = {"raw_order_items": screen_items, "raw_payments": screen_payments}[
            name
        ]
        return split_and_write(
            name,
            validate(
                warehouse.read(f"raw.{name}"),
                warehouse.read(f"{CLEAN_SCHEMA}.raw_orders"),
            ),
        )

    customers = split_and_write(
        "raw_customers", validate_customers(warehouse.read("raw.raw_customers"))
    )
    valid_customers = warehouse.read(f"{CLEAN_SCHEMA}.raw_customers")
    orders = split_and_write(
        "raw_orders", validate_orders(warehouse.read("raw.raw_orders"), valid_customers)
    )
    children = run_concurrently(
        warehouse.spark, split_child_table, ["raw_order_items", "raw_payments"]
    )
    return (
        union_all([customers, orders, *children])
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("n_rows"))
    )


def revalidate_changed_orders(
    warehouse: Warehouse, scratch: Scratch, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Revalidate the orders in ``changes`` and their lines and payments, given their current rows in ``orders``.

    Returns the valid orders, for the caller to write to the clean schema.
    """
    order_ids = changes.select("order_id").distinct()

    def quarantine_invalid(name: str, validated: DataFrame) -> DataFrame:
        staged = scratch.store(validated)
        merge_into(
            warehouse.table(f"quarantine.{name}"),
            staged.dropna(subset=REASON_COLUMN),
            ["order_id"],
            remove=order_ids,
        )
        return staged.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)

    valid_orders = quarantine_invalid(
        "raw_orders",
        validate_orders(orders, warehouse.read(f"{CLEAN_SCHEMA}.raw_customers")),
    )
    for name, validate in (
        ("raw_order_items", screen_items),
        ("raw_payments", screen_payments),
    ):
        df = warehouse.read(f"raw.{name}")
        affected_rows = salted_join(
            df, order_ids, "order_id", hot_keys(df, "order_id"), "left_semi"
        ).select(df.columns)
        valid_rows = quarantine_invalid(name, validate(affected_rows, valid_orders))
        merge_into(
            warehouse.table(f"{CLEAN_SCHEMA}.{name}"),
            valid_rows,
            ["order_id"],
            remove=order_ids,
        )
    return valid_orders


def validate_customers(customers: DataFrame) -> DataFrame:
    """Add a quarantine reason to each customer row. As in the other validators, it is null for valid rows."""
    return customers.withColumn(
        REASON_COLUMN,
        when(_any_null("customer_unique_id", "customer_state"), "null_value"),
    )


def validate_orders(orders: DataFrame, valid_customers: DataFrame) -> DataFrame:
    """Add a quarantine reason to each order row, marking all but one row per order as duplicates.

    Exact duplicates are collapsed to a count and exploded again afterwards, so the window only ranks the
    distinct versions of an order, regardless of how many duplicates it has.
    """
    is_first = (
        row_number().over(Window.partitionBy("order_id").orderBy(*orders.columns)) == 1
    )
    versions = orders.groupBy(*orders.columns).agg(count("*").alias("n_copies"))
    versions = versions.withColumn(
        "n_duplicates", col("n_copies") - is_first.cast("long")
    )
    duplicates = explode_range(versions, col("n_duplicates"), "copy")
    reason = (
        when(
            _any_null("order_status") | ~col("order_status").isin(*ACCEPTED_STATUSES),
            "bad_status",
        )
        .when(_any_null("order_purchase_timestamp"), "null_value")
        .when(_any_null("has_parent"), "orphan")
    )
    deduped = _with_parent_flag(
        versions.filter("n_duplicates < n_copies"), valid_customers, "customer_id"
    )
    validated = [
        deduped.withColumn(REASON_COLUMN, reason),
        duplicates.withColumn(REASON_COLUMN, lit("duplicate")),
    ]
    return union_all(validated).select(*orders.columns, REASON_COLUMN)


def screen_items(items: DataFrame, kept_orders: DataFrame) -> DataFrame:
    """Flag lines with a null product, null or negative amounts, or no valid order. Duplicates count as real sales."""
    reason = (
        when(_any_null("product_id", "price", "freight_value"), "null_value")
        .when(least("price", "freight_value") < 0, "negative")
        .when(_any_null("has_parent"), "orphan")
    )
    joined = _with_parent_flag(
        items, kept_orders, "order_id", hot_keys(items, "order_id")
    )
    return joined.select(*items.columns, reason.alias(REASON_COLUMN))


def screen_payments(payments: DataFrame, kept_orders: DataFrame) -> DataFrame:
    """Flag payments with a null value or no valid order."""
    reason = when(_any_null("payment_value"), "null_value").when(
        _any_null("has_parent"), "orphan"
    )
    joined = _with_parent_flag(
        payments, kept_orders, "order_id", hot_keys(payments, "order_id")
    )
    return joined.select(*payments.columns, reason.alias(REASON_COLUMN))


def _with_parent_flag(
    df: DataFrame, parents: DataFrame, join_key: str, skewed_keys: Collection[str] = ()
) -> DataFrame:
    return salted_join(
        df,
        parents.select(join_key, lit(True).alias("has_parent")),
        join_key,
        skewed_keys,
        "left",
    )


def _any_null(*columns: str) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))
