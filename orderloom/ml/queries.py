"""Entry points that run the ML models on the Parquet tables in ``data_dir``.

Predictive models are trained on the data available at a cutoff and return the actual outcome alongside each
prediction, so holdout accuracy can be computed from the result. The delivery models are saved to the
given ``warehouse``, from which ``DeliveryModel.load`` reads them to score new orders.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.analytics.customers import get_customer_purchases, compute_rfm_metrics
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.ml import buyers, catalog, delivery, demand, freight, recommendations
from orderloom.ml.delivery import DeliveryModel
from orderloom.models.sales import delivered_orders, with_lines, with_person
from orderloom.models.staging import StagingModels
from orderloom.sources.tables import Table
from orderloom.sources.warehouse import Warehouse

CUTOFF = datetime(2023, 10, 1)


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict late delivery probability, as of purchase time, for each order placed since the cutoff."""
    staging = StagingModels(spark, data_dir)
    table = (warehouse or Warehouse.fresh(spark)).table(delivery.LATE_RISK_TABLE)
    model, holdout_df = _train_and_store(
        staging, table, delivery.train_late_risk, cutoff
    )
    scored = delivery.with_late_probability(
        model, holdout_df.dropna(subset="is_late_delivery"), staging.items
    )
    return scored.select("order_id", "is_late_delivery", "late_probability")


def delivery_days_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict delivery days, as of purchase time, for each order placed since the cutoff."""
    staging = StagingModels(spark, data_dir)
    table = (warehouse or Warehouse.fresh(spark)).table(delivery.DELIVERY_DAYS_TABLE)
    model, holdout_df = _train_and_store(
        staging, table, delivery.train_delivery_days, cutoff
    )
    scored = delivery.with_predicted_days(model, holdout_df, staging.items)
    return scored.select("order_id", "delivery_days", "predicted_days")


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 1, 15)
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders per state."""
    staging = StagingModels(spark, data_dir)
    return demand.forecast_daily_orders(staging.orders, staging.customers, start)


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each existing customer's probability of ordering again within 90 days of the cutoff."""
    staging = StagingModels(spark, data_dir)
    return buyers.repeat_propensity(staging.orders, staging.customers, cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five new products to each customer with a delivered order placed before the cutoff."""
    staging = StagingModels(spark, data_dir)
    past_orders = delivered_orders(
        staging.orders.filter(col("order_purchase_ts") < timestamp_ntz_literal(cutoff))
    )
    purchases = with_lines(
        with_person(past_orders, staging.customers),
        staging.items.dropna(subset="product_id"),
    )
    return recommendations.recommend(purchases)


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, to impute missing categories and cross-check existing ones."""
    staging = StagingModels(spark, data_dir)
    return catalog.suggest_categories(staging.products, staging.items)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.with_segments(
        compute_rfm_metrics(get_customer_purchases(StagingModels(spark, data_dir)))
    )


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's base freight fee and rate per kilogram."""
    staging = StagingModels(spark, data_dir)
    return freight.freight_tariffs(
        staging.orders, staging.items, staging.customers, staging.raw("raw_products")
    )


def _train_and_store(
    staging: StagingModels,
    table: Table,
    train: Callable[[DataFrame, DataFrame], DeliveryModel],
    cutoff: datetime,
) -> tuple[DeliveryModel, DataFrame]:
    """Train and save a model, then return it as reloaded from the warehouse, along with the holdout deliveries."""
    train_df = delivery.completed_deliveries(
        delivery.delivered_before(staging.orders, cutoff), staging.customers
    )
    holdout_df = delivery.completed_deliveries(
        delivery.purchased_since(staging.orders, cutoff), staging.customers
    )
    train(train_df, staging.items).save(table)
    return DeliveryModel.load(table), holdout_df
