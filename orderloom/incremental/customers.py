"""Upsert landed customer records into the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from orderloom.ingest.records import (
    LINEAGE_COLUMNS,
    REJECT_COLUMNS,
    is_rejected,
    parse_extract_records,
)
from orderloom.operators.frames import latest_per_key
from orderloom.sources.merge import merge_into
from orderloom.sources.schemas import EXTRACTS
from orderloom.sources.warehouse import Warehouse

CUSTOMERS_TABLE = "current.customers"
INCOMING_TABLE = "staging.landed_customers"
REJECTS_TABLE = "quarantine.landed_customers"
CHANGES_TABLE = "audit.customer_changes"

CUSTOMER_COLUMNS = EXTRACTS["customers"].names


def upsert_customers(warehouse: Warehouse, landed_records: DataFrame) -> DataFrame:
    """Upsert the latest landed record for each ``customer_id`` into ``current.customers``.

    Returns the full table with each row's ``merge_action`` for this run. The table is unpartitioned because
    customer IDs are random, so any load would touch every partition. It is rewritten only if a row changes.
    """
    warehouse.distribute(
        parse_extract_records(landed_records, "customers", needs_key=True),
        when(is_rejected(), REJECTS_TABLE).otherwise(INCOMING_TABLE),
        {
            INCOMING_TABLE: [*LINEAGE_COLUMNS, *CUSTOMER_COLUMNS],
            REJECTS_TABLE: REJECT_COLUMNS,
        },
    )
    latest_records = latest_per_key(
        warehouse.read(INCOMING_TABLE),
        ["customer_id"],
        ["landed_at", "file_name", "record_no"],
    )
    target = warehouse.table(CUSTOMERS_TABLE)
    row_values = struct(*CUSTOMER_COLUMNS)
    stored_values = col("stored")
    joined_df = latest_records.join(
        target.read().select("customer_id", row_values.alias("stored")),
        "customer_id",
        "left",
    )
    merge_action = (
        when(stored_values.isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action")
    )
    changed_records = joined_df.filter(~row_values.eqNullSafe(stored_values))
    changes = warehouse.replace(
        CHANGES_TABLE, changed_records.select(*CUSTOMER_COLUMNS, merge_action)
    )
    if not changes.isEmpty():
        merge_into(target, changes.select(CUSTOMER_COLUMNS), ["customer_id"])
    actions = changes.select("customer_id", "merge_action")
    return (
        target.read()
        .join(actions, "customer_id", "left")
        .fillna({"merge_action": "unchanged"})
    )
