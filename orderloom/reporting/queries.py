"""Reports on the Parquet tables in ``data_dir``. Each materializes the marts it needs, then reads only from those."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.registry import build_warehouse_with
from orderloom.reporting import feeds, metrics
from orderloom.sources.inputs import create_local_df

DASHBOARD_TABLES = (
    "mart_monthly_revenue",
    "mart_delivery_performance",
    "dim_customers",
)


def metrics_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the ten headline metrics and the chart series as JSON, and return the exported metrics."""
    warehouse = build_warehouse_with(
        spark, data_dir, *DASHBOARD_TABLES, "mart_category_performance"
    )
    return create_local_df(
        spark,
        [metrics.export_metrics(warehouse, export_dir).values()],
        metrics.HEADLINE_SCHEMA,
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, customer count and the mean late delivery rate across states as one row."""
    return metrics.dashboard_kpis(
        build_warehouse_with(spark, data_dir, *DASHBOARD_TABLES)
    )


def feed_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue series in chronological order."""
    return feeds.monthly_revenue(
        build_warehouse_with(spark, data_dir, "mart_monthly_revenue")
    )


def top_categories(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` categories by revenue from delivered orders."""
    return feeds.top_categories(
        build_warehouse_with(spark, data_dir, "mart_category_performance"), top_n
    )


def feed_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery performance by state, sorted by descending order count."""
    return feeds.delivery_by_state(
        build_warehouse_with(spark, data_dir, "mart_delivery_performance")
    )
