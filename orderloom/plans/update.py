"""Incrementally apply order changes to a built warehouse between full builds.

Changes are merged into ``raw.raw_orders`` itself, so staging, the audit and later builds see the same orders
as the updated tables, and a full rebuild produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom.incremental import orders, restatement
from orderloom.models import dimensions, marts, registry, staging
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join
from orderloom.operators.sieve import possible_matches, split_by_possible_match
from orderloom.plans import build
from orderloom.quality import quarantine
from orderloom.session import run_concurrently
from orderloom.sources.catalog import NULL_PARTITION
from orderloom.sources.merge import merge_into
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import MissingTableError, Table
from orderloom.sources.warehouse import Warehouse

CHANGED_ORDERS_TABLE = "current.changed_orders"
CATEGORY_SUMS_TABLE = "current.category_sums"
DELIVERY_SUMS_TABLE = "current.delivery_sums"
MONTH = "order_month"


def apply_order_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Merge a change feed batch into the orders, and update the fact table, the marts and the date dimension.

    Batches may overlap and arrive out of order. After an interruption, rerun the same batch. The first update after
    a load deduplicates the orders and partitions them by month; later updates read and rewrite only the affected
    partitions. If the warehouse was built with quarantine enabled, the changed orders and their lines and payments
    are revalidated.
    """
    schema = build.source_schema_of(warehouse)
    was_up_to_date = "fct_order_items" in build.finished_models(warehouse)
    raw_orders_table = warehouse.table("raw.raw_orders")
    fact_table = warehouse.table("marts.fct_order_items")
    products_table = warehouse.table("marts.dim_products")
    if not fact_table.exists():
        raise MissingTableError(
            f"There is nothing to update at {warehouse.root}. Build it first."
        )

    with Scratch(warehouse.spark) as scratch:
        latest_df = orders.merge_changes(
            warehouse.table(CHANGED_ORDERS_TABLE), changes_df
        ).read()
        affected_df = lookup_join(
            latest_df, changes_df.select("order_id").distinct(), "order_id", "left_semi"
        )
        if raw_orders_table.current().partition_by != MONTH:
            affected_df = union_all(
                [
                    affected_df,
                    _find_duplicated_orders(raw_orders_table.read(), scratch).join(
                        affected_df, "order_id", "left_anti"
                    ),
                ]
            )
        affected_df = scratch.store(affected_df)
        current_df = valid_df = orders.exclude_deleted(affected_df).select(
            orders.ORDER_COLUMNS
        )
        if schema == quarantine.CLEAN_SCHEMA:
            valid_df = quarantine.revalidate_changed_orders(
                warehouse, scratch, current_df, affected_df
            )
            _replace_orders(
                warehouse.table(f"{schema}.raw_orders"), valid_df, affected_df
            )

        views = (staging.ORDER_ITEMS, staging.PAYMENTS, staging.CUSTOMERS)
        order_ids_df = affected_df.select("order_id").distinct()
        order_states_df = order_ids_df.join(
            valid_df.withColumn("is_deleted", lit(False)), "order_id", "left"
        ).fillna({"is_deleted": True})
        restatement.update_line_fact(
            fact_table,
            order_states_df,
            *(view.stored(warehouse, schema) for view in views),
        )
        # Update the raw orders last so that a retry detects the same duplicates.
        _replace_orders(raw_orders_table, current_df, affected_df)

    def refresh_monthly_revenue() -> None:
        _refresh_monthly_table(
            fact_table, "marts.mart_monthly_revenue", marts.monthly_revenue_from_fact
        )

    def refresh_category_mart() -> None:
        def aggregate_by_category(lines_df: DataFrame) -> DataFrame:
            return _aggregate_monthly_sums(
                marts.category_sums_from_fact(lines_df, products_table.read(), MONTH),
                "category",
            )

        sums_df = _refresh_monthly_table(
            fact_table,
            CATEGORY_SUMS_TABLE,
            aggregate_by_category,
            products_table.version_number(),
        )
        warehouse.table("marts.mart_category_performance").replace(
            marts.category_performance(sums_df)
        )

    def refresh_delivery_mart() -> None:
        def aggregate_by_state(lines_df: DataFrame) -> DataFrame:
            return _aggregate_monthly_sums(
                marts.delivery_sums_from_fact(lines_df, MONTH), "customer_state"
            )

        sums_df = _refresh_monthly_table(
            fact_table, DELIVERY_SUMS_TABLE, aggregate_by_state
        )
        warehouse.table("marts.mart_delivery_performance").replace(
            marts.delivery_performance(sums_df)
        )

    def refresh_date_dimension() -> None:
        source = warehouse.table(f"{schema}.raw_orders")
        months = sorted(source.current().folders.keys() - {NULL_PARTITION})
        boundary_orders_df = staging.ORDERS.over(
            source.read({*months[:1], *months[-1:]})
        )
        warehouse.table("marts.dim_date").replace(
            dimensions.date_dimension(boundary_orders_df)
        )

    run_concurrently(
        warehouse.spark,
        lambda job: job(),
        [
            refresh_monthly_revenue,
            refresh_category_mart,
            refresh_delivery_mart,
            refresh_date_dimension,
        ],
    )
    derived_models = ["dim_date", *(model.name for model in registry.REPORTING_MARTS)]
    build.mark_finished(
        warehouse,
        ["fct_order_items", *derived_models] if was_up_to_date else derived_models,
        schema,
    )


def _find_duplicated_orders(snapshot_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the deduplicated rows of orders that appear more than once, so their lines are no longer double-counted."""
    duplicate_ids_df = scratch.store(
        snapshot_df.groupBy("order_id").count().filter("count > 1")
    )
    candidates_df = possible_matches(
        snapshot_df.select(orders.ORDER_COLUMNS), duplicate_ids_df, "order_id"
    )
    deduplicated_df = candidates_df.distinct().join(
        duplicate_ids_df, "order_id", "left_semi"
    )
    return deduplicated_df.withColumn("is_deleted", lit(False))


def _replace_orders(
    table: Table, upserts_df: DataFrame, affected_df: DataFrame
) -> None:
    if table.current().partition_by == MONTH:
        merge_into(
            table,
            orders.with_order_month(upserts_df),
            ["order_id"],
            MONTH,
            remove=affected_df,
        )
    else:
        # Duplicated orders are already in affected_df, except those with a null order_id.
        null_id_df = table.spark.range(1).select(lit(None).alias("order_id"))
        candidates_df, unmatched_df = split_by_possible_match(
            table.read(), affected_df.select("order_id").union(null_id_df), ["order_id"]
        )
        retained_df = candidates_df.dropDuplicates(orders.ORDER_COLUMNS).join(
            affected_df, "order_id", "left_anti"
        )
        table.replace(
            orders.with_order_month(union_all([retained_df, unmatched_df, upserts_df])),
            MONTH,
        )


def _aggregate_monthly_sums(sums_df: DataFrame, group_key: str) -> DataFrame:
    measure_columns = sums_df.drop(MONTH, group_key, "order_id").columns
    return sums_df.groupBy(MONTH, group_key).agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )


def _refresh_monthly_table(
    fact_table: Table,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    lookup_version: int = 0,
) -> DataFrame:
    """Refresh a monthly aggregate table, reading only the fact partitions rewritten since its last refresh.

    Comparing partition directories instead of tracking changed orders also detects months rewritten by a run
    that was interrupted before it updated this table.
    """
    table = fact_table.warehouse.table(name)
    fact_folders = fact_table.current().folders
    metadata = {"fact_folders": fact_folders, "lookup_version": lookup_version}
    if table.notes().get("lookup_version") != lookup_version:
        return table.replace(aggregate(fact_table.read()), **metadata).read()
    changed_months = {
        month
        for month, _ in fact_folders.items() ^ table.notes()["fact_folders"].items()
    }
    return restatement.restate_months(
        table, changed_months, aggregate(fact_table.read(changed_months)), **metadata
    ).read()
