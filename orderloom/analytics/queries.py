"""Analytics queries over the Parquet tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import (
    baskets,
    customers,
    delivery,
    estimates,
    products,
    revenue,
    satisfaction,
)
from orderloom.models.staging import StagingModels
from orderloom.sources.warehouse import Warehouse


def star_revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered items, customers and revenue by home state, category and day of week."""
    staging = StagingModels(spark, data_dir)
    return revenue.compute_revenue_by_weekday(
        staging.orders, staging.items, staging.customers, staging.products
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered revenue and exact order counts by month, state and category, with all subtotals."""
    staging = StagingModels(spark, data_dir)
    return revenue.build_revenue_cube(
        staging.orders, staging.items, staging.customers, staging.products
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled daily delivered revenue with 7-day, 28-day and cumulative metrics."""
    staging = StagingModels(spark, data_dir)
    return revenue.compute_daily_trend(staging.orders, staging.items)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, revenue share and growth per category."""
    staging = StagingModels(spark, data_dir)
    return revenue.compute_category_growth(
        staging.orders, staging.items, staging.products
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment totals, shares and average installments by month and payment type."""
    staging = StagingModels(spark, data_dir)
    return revenue.compute_payment_mix(staging.orders, staging.raw("raw_payments"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count, lifetime revenue and typical purchase interval."""
    return customers.compute_lifetime_value(
        customers.get_customer_purchases(StagingModels(spark, data_dir))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.compute_cohort_retention(
        customers.get_customer_purchases(StagingModels(spark, data_dir))
    )


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly customer growth into new, retained, returned and lapsed customers."""
    return customers.compute_growth_accounting(
        customers.get_customer_purchases(StagingModels(spark, data_dir))
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        customers.get_customer_purchases(StagingModels(spark, data_dir))
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    staging = StagingModels(spark, data_dir)
    return products.get_top_products(staging.orders, staging.items, staging.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by revenue share."""
    staging = StagingModels(spark, data_dir)
    return products.assign_abc_classes(
        staging.orders, staging.items, staging.raw("raw_products")
    )


def mart_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller scorecard and write it to the marts schema."""
    staging = StagingModels(spark, data_dir)
    sellers = products.compute_seller_performance(staging.orders, staging.items)
    return Warehouse.fresh(spark).replace("marts.mart_seller_performance", sellers)


def order_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped, delivered and lost orders per month."""
    return delivery.compute_fulfilment_funnel(StagingModels(spark, data_dir).orders)


def delivery_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of approval, handling, transit and total hours per state."""
    staging = StagingModels(spark, data_dir)
    return delivery.compute_stage_percentiles(staging.orders, staging.customers)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders by day and state."""
    staging = StagingModels(spark, data_dir)
    return delivery.compute_open_backlog(staging.orders, staging.customers)


def mart_customer_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by category and by seller, and write them to the marts schema."""
    staging = StagingModels(spark, data_dir)
    reviews = staging.raw("raw_reviews")
    scores = satisfaction.compute_satisfaction_by_dimension(
        reviews, staging.orders, staging.items, staging.products
    )
    return Warehouse.fresh(spark).replace("marts.mart_customer_satisfaction", scores)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average review score by state and delivery delay band."""
    staging = StagingModels(spark, data_dir)
    return satisfaction.compute_score_by_delay(
        staging.raw("raw_reviews"), staging.orders, staging.customers
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs bought together in at least three orders."""
    return baskets.compute_pair_affinity(
        baskets.build_product_baskets(StagingModels(spark, data_dir).items)
    )


def product_copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of frequently co-purchased products."""
    return baskets.find_copurchase_groups(
        baskets.build_product_baskets(StagingModels(spark, data_dir).items)
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(
        baskets.build_product_baskets(StagingModels(spark, data_dir).items)
    )


def category_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories bought in the same order."""
    staging = StagingModels(spark, data_dir)
    return baskets.find_frequent_category_itemsets(staging.items, staging.products)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and state, with rollups, from sketches written to the marts schema."""
    staging = StagingModels(spark, data_dir)
    sketches = estimates.build_buyer_sketches(staging.orders, staging.customers)
    return estimates.estimate_unique_buyers(
        Warehouse.fresh(spark).replace("marts.buyer_sketches", sketches)
    )


def approx_active_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 7, 30 and 365 days for each day."""
    staging = StagingModels(spark, data_dir)
    return estimates.estimate_active_buyers(staging.orders, staging.customers)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    staging = StagingModels(spark, data_dir)
    return estimates.estimate_order_value_quantiles(staging.orders, staging.items)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and sellers that account for roughly 0.5% or more of all order lines."""
    return estimates.find_heavy_hitters(
        StagingModels(spark, data_dir).items, ["product_id", "seller_id"]
    )
