"""Incremental updates for the order line fact table and the monthly mart.

Both updates overwrite stored rows with recomputed values instead of applying deltas, so they are idempotent
and safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from orderloom.incremental.orders import exclude_deleted
from orderloom.models import staging
from orderloom.models.facts import line_fact
from orderloom.models.marts import monthly_revenue
from orderloom.models.sales import (
    delivered_orders,
    with_order_measures,
    with_order_value,
)
from orderloom.models.statuses import filter_delivered
from orderloom.operators.frames import union_all
from orderloom.operators.joins import hot_keys, salted_join
from orderloom.operators.sieve import possible_matches
from orderloom.sources.catalog import NULL_PARTITION
from orderloom.sources.merge import merge_into
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import Table, collect_partition_values


def update_line_fact(
    fact: Table,
    changed_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
) -> Table:
    """Replace the lines of changed orders in the fact table, rewriting only the affected month partitions.

    ``changed_orders`` holds the latest state of each changed order: its raw columns and ``is_deleted``.
    """
    with materialized(fact.spark, changed_orders) as changes:
        restate_orders(
            fact,
            changes,
            staging.ORDERS.over(exclude_deleted(changes)),
            items,
            payments,
            customers,
        )
    return fact


def restate_orders(
    fact: Table,
    order_ids: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
) -> None:
    """Replace the fact rows for ``order_ids`` with the lines of ``orders``. Both inputs are read more than once."""
    lines = line_fact(
        filter_by_keys(items, order_ids, "order_id"),
        orders,
        possible_matches(payments, order_ids, "order_id").join(
            order_ids, "order_id", "left_semi"
        ),
        possible_matches(customers, orders, "customer_id").join(
            orders, "customer_id", "left_semi"
        ),
    )
    with materialized(fact.spark, lines) as new_lines:
        merge_into(fact, new_lines, ["order_id"], "order_month", remove=order_ids)


def filter_by_keys(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Semi-join ``df`` to ``keys``, prefiltering rows during the scan, before any shuffle."""
    return salted_join(
        possible_matches(df, keys, join_key),
        keys,
        join_key,
        hot_keys(df, join_key),
        "left_semi",
    )


def update_monthly_mart(
    mart: Table, changed_orders: DataFrame, snapshot: DataFrame, items: DataFrame
) -> Table:
    """Recompute the months in the snapshot's mart where a changed order was or now is counted as delivered."""
    upserts = staging.ORDERS.over(exclude_deleted(changed_orders))
    hot_order_ids = hot_keys(snapshot, "order_id")
    superseded = salted_join(
        snapshot, changed_orders, "order_id", hot_order_ids, "left_semi"
    )
    unchanged = salted_join(
        snapshot, changed_orders, "order_id", hot_order_ids, "left_anti"
    )
    months = collect_partition_values(
        with_order_measures(filter_delivered(superseded.unionByName(upserts))),
        "order_month",
    )
    current_orders = with_order_measures(unchanged.unionByName(upserts)).filter(
        month_partition_filter(months)
    )
    return restate_months(mart, months, compute_monthly_revenue(current_orders, items))


def compute_monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly revenue, counting each order once to match a table merged on order ID."""
    return monthly_revenue(
        with_order_value(delivered_orders(orders).withColumn("n_copies", lit(1)), items)
    )


def restate_months(
    mart: Table, months: Collection[str], metrics: DataFrame, **notes: object
) -> Table:
    """Overwrite ``months`` in the monthly mart with ``metrics``, removing any that no longer have metrics."""
    unchanged = (
        mart.read().filter(~month_partition_filter(months))
        if mart.exists()
        else metrics.limit(0)
    )
    return mart.replace(unchanged.unionByName(metrics), **notes)


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly mart, setting ``is_restated`` where a month's metrics differ."""
    before_aliases = {
        "n_orders": "n_orders_before",
        "total_revenue": "total_revenue_before",
    }
    agg_exprs = (
        F.max(name).alias(name) for name in (*before_aliases.values(), *before_aliases)
    )
    comparison = (
        union_all([before.withColumnsRenamed(before_aliases), after])
        .groupBy("order_month")
        .agg(*agg_exprs)
    )
    is_restated = struct(*before_aliases) != struct(*before_aliases.values())
    return comparison.withColumn("is_restated", is_restated).fillna(
        {"n_orders": 0, "n_orders_before": 0}
    )


def month_partition_filter(months: Collection[str]) -> Column:
    """Build a predicate from month partition values. It compares dates so that scans can skip files."""
    month = col("order_month")
    in_months = month.isin(
        [lit(value).cast("date") for value in months if value != NULL_PARTITION]
    )
    if NULL_PARTITION in months:
        return month.isNull() | in_months
    return month.isNotNull() & in_months
