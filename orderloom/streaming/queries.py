"""Entry points that run each stream over all available Parquet data in ``data_dir`` and return its output.

Pass the ``warehouse`` of a previous run to resume from its checkpoint and process only new files.
Pass a trigger interval as ``every`` to keep polling for new files until the query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_to_double
from orderloom.models import staging
from orderloom.models.staging import StagingModels
from orderloom.sources.inputs import stream_input
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import changes, landing, revenue, reviews, sessions


def stream_raw_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load landed records into the typed raw tables exactly once and return load counts per extract and day."""
    warehouse = warehouse or Warehouse.fresh(spark)
    landing.load_records(
        warehouse, stream_input(spark, data_dir, "landed_records"), every
    ).awaitTermination()
    return landing.load_progress(warehouse)


def stream_orders_current(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the current state of every order in the change feed."""
    warehouse = warehouse or Warehouse.fresh(spark)
    changes.track_order_states(
        warehouse, _change_feed(spark, data_dir), every
    ).awaitTermination()
    return warehouse.read(changes.ORDER_STATES_TABLE).drop("day")


def stream_hourly_status_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deduplicated order changes per hour and status."""
    warehouse = warehouse or Warehouse.fresh(spark)
    changes.count_hourly_statuses(
        warehouse, _change_feed(spark, data_dir), every
    ).awaitTermination()
    return warehouse.read(changes.HOURLY_COUNTS_TABLE).drop("month")


def stream_late_delivery_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return one alert for each order in the change feed that missed its estimated delivery date."""
    warehouse = warehouse or Warehouse.fresh(spark)
    feed = _change_feed(spark, data_dir)
    changes.alert_on_late_deliveries(
        warehouse, feed, StagingModels(spark, data_dir).customers, every
    ).awaitTermination()
    return warehouse.read(changes.ALERTS_TABLE).drop("day", "last_seen_at")


def stream_order_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Split the change feed into clean and quarantined rows, and count test failures per day received."""
    warehouse = warehouse or Warehouse.fresh(spark)
    changes.monitor_change_quality(
        warehouse, _change_feed(spark, data_dir), every
    ).awaitTermination()
    return changes.change_quality_by_day(warehouse)


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly revenue mart from the order item stream and return it."""
    warehouse = warehouse or Warehouse.fresh(spark)
    items = staging.ORDER_ITEMS.over(stream_input(spark, data_dir, "raw_order_items"))
    revenue.track_monthly_revenue(
        warehouse, items, StagingModels(spark, data_dir).orders, every
    ).awaitTermination()
    return cast_to_double(
        warehouse.read(revenue.MONTHLY_REVENUE_TABLE),
        "total_revenue",
        "avg_order_value",
    )


def stream_delivery_review_match(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join deliveries to the reviews answered within a week of delivery."""
    warehouse = warehouse or Warehouse.fresh(spark)
    orders = staging.ORDERS.over(stream_input(spark, data_dir, "raw_orders"))
    reviews.match_reviews(
        warehouse, orders, stream_input(spark, data_dir, "raw_reviews"), every
    ).awaitTermination()
    return warehouse.read(reviews.MATCHES_TABLE)


def stream_checkout_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each unique customer's orders, allowing at most one hour between consecutive orders."""
    warehouse = warehouse or Warehouse.fresh(spark)
    orders = staging.ORDERS.over(stream_input(spark, data_dir, "raw_orders"))
    sessions.track_sessions(
        warehouse, orders, StagingModels(spark, data_dir).customers, every
    ).awaitTermination()
    return warehouse.read(sessions.SESSIONS_TABLE).drop("month")


def _change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "raw_order_changes")
