"""Customer, product and date dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    dayofmonth,
    explode,
    month,
    sequence,
    struct,
    when,
    year,
)

from orderloom.functions.dates import truncate_to_day, is_weekend, weekday_from_sunday

PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "category_english",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def location_counts(customers: DataFrame) -> DataFrame:
    """Count accounts per unique customer and (state, city). Each row of ``customers`` is one account."""
    return customers.groupBy(
        "customer_unique_id", "customer_state", "customer_city"
    ).agg(count("*").alias("n_accounts"))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per unique customer, with the most common location across their accounts.

    Locations are ranked by (state, city) pair, not by state alone. Ties are broken by state, then city, both
    descending. If the top pair has a null state or city, that field falls back to the next pair that has it.
    """
    sort_key = struct("n_accounts", "customer_state", "customer_city")

    def pick_top_non_null(col_name: str) -> Column:
        return F.max(when(col(col_name).isNotNull(), sort_key))[col_name].alias(
            col_name
        )

    return (
        location_counts(customers)
        .groupBy("customer_unique_id")
        .agg(
            pick_top_non_null("customer_state"),
            pick_top_non_null("customer_city"),
            F.sum("n_accounts").alias("order_account_count"),
        )
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Return one row per product, including unsold products, with its English category name."""
    return products.select(*PRODUCT_COLUMNS)


def purchase_period(orders: DataFrame) -> DataFrame:
    """Return a single row with the first and last purchase dates, both null if there are no purchases."""
    purchase_date = truncate_to_day("order_purchase_ts")
    return orders.agg(
        F.min(purchase_date).alias("first_day"), F.max(purchase_date).alias("last_day")
    )


def purchase_days(orders: DataFrame) -> DataFrame:
    """Return a date spine (``date_day``) from the first purchase to the last, including days without orders."""
    return purchase_period(orders).select(
        explode(sequence("first_day", "last_day")).alias("date_day")
    )


def date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day of the purchase period, with its calendar attributes."""
    day = col("date_day")
    return purchase_days(orders).select(
        day,
        year(day).cast("long").alias("year"),
        month(day).cast("long").alias("month"),
        dayofmonth(day).cast("long").alias("day_of_month"),
        weekday_from_sunday(day).alias("day_of_week"),
        date_format(day, "yyyy-MM").alias("year_month"),
        date_format(day, "MMMM").alias("month_name"),
        is_weekend(weekday_from_sunday(day)).alias("is_weekend"),
    )
