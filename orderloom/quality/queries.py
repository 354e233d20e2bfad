"""Data quality checks on the Parquet tables in ``data_dir``. Failures are returned and logged, never raised."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from orderloom.models import registry
from orderloom.models.staging import StagingModels
from orderloom.quality import data_tests, integrity, monitors, profiles, quarantine
from orderloom.quality.data_tests import DataTest
from orderloom.sources.inputs import read_input, read_inputs
from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.warehouse import Warehouse


def declared_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all 34 declared tests, without persisting the models or enforcing quality gates."""
    staging = StagingModels(spark, data_dir)
    return data_tests.build_test_report(
        spark, {name: registry.evaluate(name, staging) for name in registry.MODEL_NAMES}
    )


def unaccepted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and order counts for each status outside the accepted values. Severity: error."""
    test = data_tests.ACCEPTED_STATUS
    failures_by_status = (
        StagingModels(spark, data_dir)
        .orders.filter(test.offends)
        .groupBy("order_status")
    )
    return _store_and_read_failures(
        test,
        failures_by_status.agg(
            count("*").alias("n_rows"), count_distinct("order_id").alias("n_orders")
        ),
    )


def negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a negative price or freight value. Severity: error."""
    test = data_tests.NO_NEGATIVE_PRICES
    return _store_and_read_failures(
        test, test.failures(StagingModels(spark, data_dir).items)
    )


def delivered_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with no delivery timestamp. Severity: warning."""
    test = data_tests.DELIVERED_HAS_DATE
    return _store_and_read_failures(
        test, test.failures(StagingModels(spark, data_dir).orders)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in orders, order items and reviews."""
    return integrity.find_duplicate_keys(
        read_inputs(spark, data_dir, integrity.PRIMARY_KEYS)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, and orders without items or payments."""
    return integrity.find_orphan_keys(
        read_inputs(spark, data_dir, [*RAW_TABLES, "raw_reviews"])
    )


def lifecycle_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lifecycle timestamps are out of sequence."""
    return integrity.find_out_of_order_stages(StagingModels(spark, data_dir).orders)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total does not match their item total."""
    staging = StagingModels(spark, data_dir)
    return integrity.find_payment_mismatches(
        staging.orders, staging.items, staging.payments
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross value, monthly revenue and category revenue for each month."""
    staging = StagingModels(spark, data_dir)
    return integrity.build_revenue_bridge(staging.orders, staging.items)


def quarantine_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw tables into valid and quarantined rows, and count each outcome."""
    warehouse = Warehouse.fresh(spark).link_raw_tables(
        data_dir, quarantine.VALIDATED_TABLES
    )
    return quarantine.quarantine_raw_tables(warehouse)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 13),
    warn_hours: int = 48,
    error_hours: int = 168,
) -> DataFrame:
    """Check each source's freshness at ``as_of``. The system clock is not used, so reruns are deterministic."""
    tables = read_inputs(spark, data_dir, monitors.SOURCE_TIMESTAMP_COLUMNS)
    landed_df = read_input(spark, data_dir, "landed_records")
    return monitors.source_freshness(tables, landed_df, as_of, warn_hours, error_hours)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose order count deviates sharply from the preceding four weeks."""
    return monitors.check_daily_volume(StagingModels(spark, data_dir).orders)


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month price drift for each category."""
    staging = StagingModels(spark, data_dir)
    return monitors.compute_price_drift(staging.orders, staging.items, staging.products)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items whose price is an outlier for the product, e.g. due to a misplaced decimal point."""
    return monitors.find_price_outliers(StagingModels(spark, data_dir).items)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of the usual spelling of statuses, locations, categories and payment types."""
    return monitors.find_spelling_variants(
        read_inputs(spark, data_dir, monitors.LABEL_COLUMNS.values())
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six raw tables, using approximate distinct counts."""
    return profiles.compute_approx_profile(read_inputs(spark, data_dir, RAW_TABLES))


def _store_and_read_failures(test: DataTest, failures_df: DataFrame) -> DataFrame:
    _, stored_df = data_tests.store_test_failures(
        Warehouse.fresh(failures_df.sparkSession), test, failures_df
    )
    return stored_df
