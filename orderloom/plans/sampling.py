"""Referentially consistent sampling of the raw tables for development and test runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from orderloom.models.sales import deduplicate_orders
from orderloom.operators.joins import hot_keys, salted_join
from orderloom.session import run_concurrently
from orderloom.sources.warehouse import Warehouse

_HASH_RANGE = 1_000_000


def write_sample(
    raw: Mapping[str, DataFrame],
    target: Warehouse,
    fraction: float = 0.1,
    seed: int = 2024,
) -> None:
    """Write a sample of orders and their related records to the target's raw schema.

    Orders are sampled by a hash of ``order_id``, so the selection is stable across reruns and new data.
    The same predicate filters order items and payments at scan time, before any shuffle.
    """
    is_sampled = pmod(xxhash64(lit(seed), "order_id"), lit(_HASH_RANGE)) < int(
        fraction * _HASH_RANGE
    )
    sampled_order_ids = (
        raw["raw_orders"].filter(is_sampled).select("order_id").distinct()
    )

    def filter_to_sampled_orders(name: str) -> DataFrame:
        df = raw[name].filter(is_sampled)
        return salted_join(
            df, sampled_order_ids, "order_id", hot_keys(df, "order_id"), "left_semi"
        )

    def get_referenced_rows(name: str, join_key: str, by: str) -> DataFrame:
        return raw[name].join(
            target.read(f"raw.{by}").select(join_key).distinct(), join_key, "left_semi"
        )

    def store(**tables: DataFrame) -> None:
        run_concurrently(
            target.spark,
            lambda name: target.table(f"raw.{name}").replace(tables[name]),
            tables,
        )

    store(
        raw_orders=raw["raw_orders"].filter(is_sampled),
        raw_order_items=filter_to_sampled_orders("raw_order_items"),
        raw_payments=filter_to_sampled_orders("raw_payments"),
        raw_category_translation=raw["raw_category_translation"],
    )
    store(
        raw_customers=get_referenced_rows(
            "raw_customers", "customer_id", by="raw_orders"
        ),
        raw_products=get_referenced_rows(
            "raw_products", "product_id", by="raw_order_items"
        ),
    )


def order_contents(warehouse: Warehouse) -> DataFrame:
    """Return each raw order's row, line item and payment counts, and whether its customer record exists."""
    orders = deduplicate_orders(warehouse.read("raw.raw_orders"))
    for name, count_col in (
        ("raw_order_items", "n_lines"),
        ("raw_payments", "n_payments"),
    ):
        counts = (
            warehouse.read(f"raw.{name}")
            .groupBy("order_id")
            .agg(count("*").alias(count_col))
        )
        orders = orders.join(counts, "order_id", "left")
    customers = warehouse.read("raw.raw_customers").select(
        "customer_id", lit(True).alias("has_customer")
    )
    return (
        orders.join(customers, "customer_id", "left")
        .select(
            "order_id",
            col("n_copies").alias("n_order_rows"),
            "n_lines",
            "n_payments",
            "has_customer",
        )
        .fillna({"n_lines": 0, "n_payments": 0, "has_customer": False})
    )
