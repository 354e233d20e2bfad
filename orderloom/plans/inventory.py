"""Row counts and control totals for a built warehouse, queried through the catalog to match what users see."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from orderloom.functions.money import MONEY_TYPE, total
from orderloom.models import registry
from orderloom.models.staging import VIEWS
from orderloom.operators.frames import union_all
from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.warehouse import Warehouse

LAYERS = (
    dict.fromkeys(RAW_TABLES, "raw")
    | dict.fromkeys(VIEWS, "staging")
    | dict.fromkeys(registry.TABLES, "marts")
)

# The column summed to reconcile each model with its upstream and downstream models.
CONTROL_AMOUNTS = {
    "stg_order_items": "item_price",
    "stg_payments": "total_payment_value",
    "fct_order_items": "item_total_value",
    "mart_monthly_revenue": "total_revenue",
    "mart_category_performance": "total_revenue",
}


def published(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table or model through the catalog."""
    return warehouse.spark.table(warehouse.catalog_name(f"{LAYERS[name]}.{name}"))


def control_totals(
    warehouse: Warehouse, names: Iterable[str] = registry.MODEL_NAMES
) -> DataFrame:
    """Return the row count and, where applicable, the monetary control total of each published model."""

    def compute_totals(name: str) -> DataFrame:
        amount = (
            total(CONTROL_AMOUNTS[name])
            if name in CONTROL_AMOUNTS
            else lit(None).cast(MONEY_TYPE)
        )
        return published(warehouse, name).agg(
            lit(name).alias("model_name"),
            lit(LAYERS[name]).alias("schema_name"),
            lit(_materialization_type(name)).alias("materialized"),
            count("*").alias("n_rows"),
            amount.alias("amount"),
        )

    return union_all(map(compute_totals, names))


def key_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct first-column values of each published raw table and model."""

    def build_count_query(name: str) -> str:
        return f"""
            SELECT '{LAYERS[name]}' AS schema_name, '{name}' AS table_name, '{_materialization_type(name)}' AS materialized,
                   count(*) AS n_rows, count(DISTINCT `{published(warehouse, name).columns[0]}`) AS n_keys
            FROM {warehouse.catalog_name(f"{LAYERS[name]}.{name}")}
        """

    return warehouse.spark.sql("UNION ALL".join(map(build_count_query, LAYERS)))


def refresh_record(warehouse: Warehouse) -> DataFrame:
    """Return each table model's row count and the number of the refresh run that completed it."""

    def get_refresh_stats(model: registry.TableModel) -> DataFrame:
        table = warehouse.table(model.table_name)
        return table.read().agg(
            lit(model.name).alias("model_name"),
            lit(table.notes().get("run")).cast("int").alias("finished_in_run"),
            count("*").alias("n_rows"),
        )

    return union_all(map(get_refresh_stats, registry.TABLES.values()))


def _materialization_type(name: str) -> str:
    return "view" if name in VIEWS else "table"
