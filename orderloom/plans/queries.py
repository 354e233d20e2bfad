"""Warehouse-level jobs over the Parquet tables in ``data_dir``. Each job returns a report DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import marts, registry
from orderloom.plans import build, end_to_end, inventory, sampling, update
from orderloom.plans.dictionary import write_dictionary
from orderloom.plans.reopen import open_warehouse
from orderloom.plans.storefronts import add_storefront
from orderloom.quality.audit import audit
from orderloom.quality.data_tests import DataTest
from orderloom.quality.house_rules import BUSINESS_RULE_TESTS
from orderloom.sources.inputs import read_input, read_inputs
from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse


def landed_files_to_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Load the landed CSV records, build and test the warehouse, and export the metrics if the build passes."""
    warehouse = (
        Warehouse(spark, warehouse_dir) if warehouse_dir else Warehouse.fresh(spark)
    )
    return end_to_end.run_landed_to_metrics(
        warehouse, read_input(spark, data_dir, "landed_records"), export_dir
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all models, skipping those downstream of a failed model."""
    return build.build(Warehouse.fresh(spark).link_raw_tables(data_dir)).summary(spark)


def build_with_own_tests(
    spark: SparkSession, data_dir: str, tests: Sequence[DataTest] = BUSINESS_RULE_TESTS
) -> DataFrame:
    """Build all models, gated by the given data tests, and report the result of each test."""
    return build.build(
        Warehouse.fresh(spark).link_raw_tables(data_dir), tests=tests
    ).test_report(spark, tests)


def warehouse_build_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that would block a build, then build and test all models."""
    return build.build_quarantined(
        Warehouse.fresh(spark).link_raw_tables(data_dir)
    ).summary(spark)


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models without test gates, and report their row counts and control totals."""
    return inventory.control_totals(_build_refreshed_warehouse(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models and check the business invariants on the stored tables."""
    return audit(_build_refreshed_warehouse(spark, data_dir))


def warehouse_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh interrupted while writing the first mart, then resume it using only persisted state."""
    interrupted = Warehouse.fresh(spark).link_raw_tables(data_dir)
    build.refresh(interrupted, [model.name for model in registry.STAR_SCHEMA])
    monthly_revenue_df = marts.monthly_revenue_from_fact(
        interrupted.read("marts.fct_order_items")
    )
    interrupted.table("marts.mart_monthly_revenue").write(monthly_revenue_df)

    restarted = Warehouse(spark, interrupted.root, interrupted.schema_prefix)
    build.refresh(restarted, resume=True)
    return inventory.refresh_record(restarted)


def warehouse_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a built warehouse, and report the row counts and control totals of its tables."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    update.apply_order_changes(
        warehouse, read_input(spark, data_dir, "raw_order_changes")
    )
    return inventory.control_totals(warehouse, registry.TABLES)


def warehouse_add_storefront(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a second storefront's landed records into a built warehouse, and report row counts before and after."""
    warehouse = _build_self_contained_warehouse(spark, data_dir)
    counts_df = inventory.control_totals(warehouse, inventory.LAYERS).select(
        "model_name", "n_rows"
    )
    before_df = materialize(counts_df.toDF("model_name", "n_rows_before").coalesce(1))
    add_storefront(warehouse, read_input(spark, data_dir, "landed_records"))
    after_df = inventory.control_totals(warehouse, inventory.LAYERS).select(
        "model_name", "n_rows", "amount"
    )
    return before_df.join(after_df, "model_name").withColumnRenamed(
        "model_name", "table_name"
    )


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, reopen it from its root path under a new schema prefix, and count rows and keys via SQL."""
    warehouse = _build_self_contained_warehouse(spark, data_dir)
    return inventory.key_counts(
        open_warehouse(spark, warehouse.root, f"reopened_{warehouse.schema_prefix}")
    )


def warehouse_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and document each column's type, description, dependencies, tests and null count."""
    return write_dictionary(_build_self_contained_warehouse(spark, data_dir))


def dev_warehouse_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of the orders with their related records, and summarize each sampled order."""
    sample_warehouse = Warehouse.fresh(spark)
    sampling.write_sample(read_inputs(spark, data_dir, RAW_TABLES), sample_warehouse)
    return sampling.order_contents(sample_warehouse)


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark).link_raw_tables(data_dir)
    build.refresh(warehouse)
    return warehouse


def _build_self_contained_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark).copy_raw_tables(data_dir)
    build.refresh(warehouse)
    return warehouse
