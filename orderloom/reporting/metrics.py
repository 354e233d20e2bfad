"""Headline business metrics, computed only from the materialized marts."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from orderloom.functions.money import rounded_ratio, total
from orderloom.operators.frames import combine_summaries
from orderloom.reporting import feeds
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.warehouse import Warehouse

HEADLINE_METRICS = {
    "total_revenue": "double",
    "total_delivered_orders": "bigint",
    "average_order_value": "double",
    "top_category_by_revenue": "string",
    "top_category_revenue": "double",
    "weighted_avg_delivery_days": "double",
    "weighted_pct_late_deliveries": "double",
    "n_months_of_data": "bigint",
    "n_categories": "bigint",
    "n_unique_customers": "bigint",
}
HEADLINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in HEADLINE_METRICS.items()
)

METRICS_FILE = "headline_metrics.json"
MONTHLY_SERIES_FILE = "monthly_revenue.json"
CATEGORY_SERIES_FILE = "top_categories.json"


def average_order_value() -> Column:
    """Return total revenue divided by total orders over the monthly mart, rounded half-even to the cent."""
    return rounded_ratio(F.sum("total_revenue"), F.sum("n_orders"), 2, half_even=True)


def compute_headline_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute the ten headline metrics as one row. Delivery metrics are weighted by each state's order count."""

    def weighted_avg_by_orders(column: str) -> Column:
        return rounded_ratio(
            F.sum(col(column) * col("n_orders")), F.sum("n_orders"), 2
        ).alias(f"weighted_{column}")

    revenue = col("total_revenue")
    return combine_summaries(
        warehouse.read("marts.mart_monthly_revenue").agg(
            total(revenue).alias("total_revenue"),
            _total_orders().alias("total_delivered_orders"),
            average_order_value().alias("average_order_value"),
            count("*").alias("n_months_of_data"),
        ),
        warehouse.read("marts.mart_category_performance").agg(
            min_by("category", struct(revenue.isNull(), -revenue, "category")).alias(
                "top_category_by_revenue"
            ),
            F.max(revenue).alias("top_category_revenue"),
            count("*").alias("n_categories"),
        ),
        warehouse.read("marts.mart_delivery_performance").agg(
            weighted_avg_by_orders("avg_delivery_days"),
            weighted_avg_by_orders("pct_late_deliveries"),
        ),
        warehouse.read("marts.dim_customers").agg(
            count("*").alias("n_unique_customers")
        ),
    ).select(
        *(col(name).cast(data_type) for name, data_type in HEADLINE_METRICS.items())
    )


def dashboard_kpis(warehouse: Warehouse) -> DataFrame:
    """Return the dashboard KPIs as one row. Unlike in the export, the late rate is an unweighted mean across states."""
    late_rate = rounded_ratio(F.sum("pct_late_deliveries"), count("*"), 2)
    return combine_summaries(
        warehouse.read("marts.mart_monthly_revenue").agg(
            total("total_revenue").cast("double").alias("total_revenue"),
            _total_orders().alias("total_orders"),
        ),
        warehouse.read("marts.dim_customers").agg(count("*").alias("n_customers")),
        warehouse.read("marts.mart_delivery_performance").agg(
            late_rate.cast("double").alias("avg_pct_late")
        ),
    )


def export_metrics(warehouse: Warehouse, folder: str | None = None) -> dict:
    """Write the headline metrics and the two chart series as JSON files, and return the metrics.

    Files are written to ``folder`` (default: the warehouse's ``exports`` directory), overwriting previous exports.
    """
    folder = folder or warehouse.path("exports")
    report_dfs = [
        compute_headline_metrics(warehouse),
        feeds.monthly_revenue(warehouse),
        feeds.top_categories(warehouse),
    ]
    (metrics,), monthly_series, category_series = run_concurrently(
        warehouse.spark, _collect_as_dicts, report_dfs
    )
    for file_name, content in (
        (MONTHLY_SERIES_FILE, monthly_series),
        (CATEGORY_SERIES_FILE, category_series),
        (METRICS_FILE, metrics),
    ):
        files.write_text(
            warehouse.spark,
            f"{folder}/{file_name}",
            json.dumps(content, indent=2, default=str) + "\n",
        )
    return metrics


def _total_orders() -> Column:
    return coalesce(F.sum("n_orders"), lit(0))


def _collect_as_dicts(rows: DataFrame) -> list[dict]:
    return [row.asDict() for row in rows.collect()]
