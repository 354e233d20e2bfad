"""Load an additional storefront's landed extracts into an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orderloom.incremental.orders import with_order_month
from orderloom.incremental.restatement import restate_orders, filter_by_keys
from orderloom.ingest import landed
from orderloom.ingest.extracts import raw_table_name
from orderloom.ingest.records import (
    LINEAGE_COLUMNS,
    REJECT_COLUMNS,
    REJECTS_TABLE,
    is_header,
    is_rejected,
    parse_records,
)
from orderloom.models import staging
from orderloom.operators.frames import latest_per_key, union_all
from orderloom.plans.build import (
    finished_models,
    mark_finished,
    refresh,
    source_schema_of,
)
from orderloom.plans.update import MONTH
from orderloom.session import run_concurrently
from orderloom.sources.merge import merge_into
from orderloom.sources.schemas import EXTRACTS
from orderloom.sources.scratch import Scratch, materialized
from orderloom.sources.warehouse import Warehouse

# Extracts whose first column is the primary key. Order lines and payments have none: identical rows are separate sales.
KEYED_EXTRACTS = ("orders", "customers", "products", "category_translation")
ARRIVAL_ORDER = ("landed_at", "file_name", "record_no")
_FACT_MODEL = "fct_order_items"


def add_storefront(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Append new order lines and payments, upsert the latest record per key, and refresh the models.

    Records that cannot be parsed or lack their first field are quarantined. All versions of keyed records are kept
    in the ``landed`` schema, so batching and load order do not affect the result. Safe to rerun after an interruption.
    If the line fact table was up to date, only the affected orders are restated; otherwise it is fully rebuilt.
    """
    load_id = landed.get_next_load_id(warehouse)
    new_records_df = landed.get_new_records(warehouse, records_df.filter(~is_header()))
    if not new_records_df.isEmpty():
        was_up_to_date = source_schema_of(
            warehouse
        ) == "raw" and _FACT_MODEL in finished_models(warehouse)
        columns_by_table = {REJECTS_TABLE: REJECT_COLUMNS}
        destination = when(is_rejected(), REJECTS_TABLE)
        for name, schema in EXTRACTS.items():
            table, lineage_columns = (
                (_versions_table(name), LINEAGE_COLUMNS)
                if name in KEYED_EXTRACTS
                else (raw_table_name(name), ())
            )
            columns_by_table[table] = [*lineage_columns, *schema.names]
            destination = destination.when(col("extract_name") == name, table)
        parsed = warehouse.distribute(
            parse_records(new_records_df, needs_key=True),
            destination,
            columns_by_table,
            load_id,
        )
        run_concurrently(
            warehouse.spark,
            lambda name: _upsert_latest(warehouse, name, load_id),
            KEYED_EXTRACTS,
        )
        landed.mark_records_loaded(warehouse, parsed, load_id)
        if was_up_to_date and _FACT_MODEL not in finished_models(warehouse):
            _restate_fact(warehouse, load_id)
    refresh(warehouse, resume=True)


def _upsert_latest(warehouse: Warehouse, extract: str, load_id: int) -> None:
    versions = warehouse.table(_versions_table(extract))
    columns = EXTRACTS[extract].names
    batch_df = versions.read_batches([load_id])
    merge_key = columns[:1]
    target = warehouse.table(raw_table_name(extract))
    if not target.exists() or not batch_df.isEmpty():
        latest_df = latest_per_key(versions.read(), merge_key, ARRIVAL_ORDER).join(
            batch_df.select(merge_key).distinct(), merge_key
        )
        with materialized(warehouse.spark, latest_df.select(columns)) as upserts_df:
            if target.exists() and target.current().partition_by == MONTH:
                merge_into(target, with_order_month(upserts_df), merge_key, MONTH)
            else:
                merge_into(target, upserts_df, merge_key)


def _restate_fact(warehouse: Warehouse, load_id: int) -> None:
    """Restate the fact rows of every order that has an order, line, payment or customer record in the given load."""

    def read_batch_keys(table: str, key: str) -> DataFrame:
        return warehouse.table(table).read_batches([load_id]).select(key)

    orders_df = staging.ORDERS.stored(warehouse)
    tables = (
        _versions_table("orders"),
        raw_table_name("order_items"),
        raw_table_name("payments"),
    )
    customer_orders_df = filter_by_keys(
        orders_df,
        read_batch_keys(_versions_table("customers"), "customer_id"),
        "customer_id",
    )
    affected_df = union_all(
        [
            customer_orders_df.select("order_id"),
            *(read_batch_keys(table, "order_id") for table in tables),
        ]
    )
    related_dfs = (
        view.stored(warehouse)
        for view in (staging.ORDER_ITEMS, staging.PAYMENTS, staging.CUSTOMERS)
    )
    with Scratch(warehouse.spark) as scratch:
        order_ids_df = scratch.store(affected_df.distinct())
        current_df = scratch.store(filter_by_keys(orders_df, order_ids_df, "order_id"))
        restate_orders(
            warehouse.table(f"marts.{_FACT_MODEL}"),
            order_ids_df,
            current_df,
            *related_dfs,
        )
    mark_finished(warehouse, [_FACT_MODEL], "raw")


def _versions_table(extract: str) -> str:
    return f"landed.{extract}"
