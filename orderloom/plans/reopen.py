"""Register an existing warehouse in the catalog so a later session can query it with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderloom.models.staging import VIEWS
from orderloom.plans.build import source_schema_of
from orderloom.sources.tables import MissingTableError
from orderloom.sources.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, root: str, schema_prefix: str = ""
) -> Warehouse:
    """Publish every table and staging view of the warehouse at ``root`` without rebuilding or writing data.

    Nothing is published if any name conflicts with an existing catalog entry. Use ``schema_prefix`` to open it
    alongside another warehouse.
    """
    warehouse = Warehouse(spark, root, schema_prefix)
    tables = {table.name: table for table in warehouse.tables()}
    if not tables:
        raise MissingTableError(f"There is no warehouse at {warehouse.root}.")
    for name in (*tables, *(f"staging.{view}" for view in VIEWS)):
        warehouse.catalog_entry(name).own_properties()
    for table in tables.values():
        table.publish()
    schema = source_schema_of(warehouse)
    for view in VIEWS.values():
        if all(f"{schema}.{source}" in tables for source in view.sources):
            view.publish(warehouse, schema)
    return warehouse
