"""Customer satisfaction metrics based on the review scores of delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from orderloom.functions.dates import days_between
from orderloom.functions.money import ratio
from orderloom.models.sales import delivered_orders, with_account, with_lines
from orderloom.operators.frames import latest_per_key

LOW_SCORE_THRESHOLD = 2

# Inclusive upper bound of each band, in days past the estimated delivery date.
DELAY_BANDS = {"early": -1, "on_the_day": 0, "late_1_3": 3, "late_4_7": 7}
LAST_DELAY_BAND = "late_8_plus"


def get_latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the latest valid ``review_score`` for each order, breaking timestamp ties by lowest score."""
    valid_reviews = reviews.filter(col("review_score").between(1, 5))
    scores = valid_reviews.select("order_id", "review_score", "review_answer_timestamp")
    latest_scores = latest_per_key(
        scores, ["order_id"], ["review_answer_timestamp", -col("review_score")]
    )
    return latest_scores.select("order_id", "review_score")


def compute_satisfaction_by_dimension(
    reviews: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the average score and low-score share per category and per seller, counting an order once per group."""
    order_scores = get_latest_review_scores(reviews).join(
        delivered_orders(orders), "order_id", "left_semi"
    )
    dimension_scores = (
        with_lines(order_scores, items, products)
        .withColumnRenamed("seller_id", "seller")
        .unpivot(
            ["order_id", "review_score"], ["category", "seller"], "dimension", "member"
        )
        .filter(col("member").isNotNull())
        .distinct()
    )
    return dimension_scores.groupBy("dimension", "member").agg(
        count("*").alias("n_orders"),
        avg("review_score").alias("avg_review_score"),
        ratio(count_if(col("review_score") <= LOW_SCORE_THRESHOLD), count("*")).alias(
            "low_score_share"
        ),
    )


def compute_score_by_delay(
    reviews: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the average review score by state and delay band (days from estimated to actual delivery)."""
    delay_days = days_between(
        "order_estimated_delivery_ts", "order_delivered_customer_ts"
    )
    band = coalesce(
        *(when(delay_days <= max_days, name) for name, max_days in DELAY_BANDS.items()),
        lit(LAST_DELAY_BAND),
    )
    scored_orders = delivered_orders(orders.filter(delay_days.isNotNull())).join(
        get_latest_review_scores(reviews), "order_id", "left"
    )
    return (
        with_account(scored_orders, customers)
        .groupBy("customer_state", band.alias("delay_band"))
        .agg(
            count("*").alias("n_orders"),
            count("review_score").alias("n_scored"),
            avg("review_score").alias("avg_review_score"),
        )
    )
