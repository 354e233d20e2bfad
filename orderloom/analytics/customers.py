"""Customer value and retention analytics. A customer is a unique person, who may have several accounts.

Orders are pre-aggregated by customer and day or month. This bounds each per-customer window partition by the
number of periods, even for a reseller with a large share of all orders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    lag,
    lead,
    lit,
    median,
    posexplode,
    sequence,
    unix_date,
    when,
)

from orderloom.functions.dates import truncate_to_day, month_index
from orderloom.functions.money import MONEY_TYPE, ratio, sum_or_zero, integer_divide
from orderloom.models.sales import (
    filter_dated_orders,
    delivered_orders,
    with_order_value,
    with_person,
)
from orderloom.models.staging import StagingModels
from orderloom.operators.ordered import order_statistics
from orderloom.sources.scratch import materialize

CUSTOMER_KEY = "customer_unique_id"
N_RFM_BUCKETS = 5


def get_customer_purchases(staging: StagingModels) -> DataFrame:
    """Return one row per delivered order with lines, a purchase time and a known customer, adding ``order_value``."""
    return with_person(
        with_order_value(
            delivered_orders(filter_dated_orders(staging.orders)), staging.items
        ),
        staging.customers,
    )


def compute_lifetime_value(purchases: DataFrame) -> DataFrame:
    """Compute each customer's first and last purchase, order count, revenue and median gap between purchase days."""
    daily_purchases = purchases.groupBy(
        CUSTOMER_KEY, truncate_to_day("order_purchase_ts").alias("day")
    ).agg(
        F.min("order_purchase_ts").alias("first_ts"),
        F.max("order_purchase_ts").alias("last_ts"),
        count("*").alias("n_orders"),
        F.sum("order_value").alias("spent"),
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy(CUSTOMER_KEY).orderBy("day"))
    )
    return (
        daily_purchases.withColumn("gap", gap_days)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.min("first_ts").alias("first_purchase_ts"),
            F.max("last_ts").alias("last_purchase_ts"),
            F.sum("n_orders").alias("n_orders"),
            sum_or_zero("spent").alias("lifetime_value"),
            ratio(sum_or_zero("spent"), F.sum("n_orders")).alias("avg_order_value"),
            median("gap").alias("median_gap_days"),
        )
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    monthly_spend = purchases.groupBy(CUSTOMER_KEY, "order_month").agg(
        F.sum("order_value").alias("spent")
    )
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy(CUSTOMER_KEY))
        )
        .groupBy(
            "cohort_month",
            (month_index("order_month") - month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("n_active"), sum_or_zero("spent").alias("revenue"))
    )
    cohort_size = first("n_active").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        ratio(col("n_active"), cohort_size).alias("retention"),
        "revenue",
    )


def compute_growth_accounting(purchases: DataFrame) -> DataFrame:
    """Count new, retained, returned (reactivated) and lapsed (churned) customers per month.

    For every month: active = previous month's active + new + returned - lapsed.
    """
    month = col("order_month")
    gap_months = month_index(month) - lag(month_index(month)).over(
        Window.partitionBy(CUSTOMER_KEY).orderBy(month)
    )
    monthly_active = (
        purchases.select(CUSTOMER_KEY, month)
        .distinct()
        .withColumn("months_away", gap_months)
        .groupBy(month)
        .agg(
            count("*").alias("n_active"),
            count_if(col("months_away").isNull()).alias("n_new"),
            count_if(col("months_away") == 1).alias("n_retained"),
            count_if(col("months_away") > 1).alias("n_returned"),
        )
    )
    # This unpartitioned window has one row per month. Fill in missing months, since all active customers lapse then.
    month_window = Window.orderBy(month)
    fill_end_month = coalesce(add_months(lead(month).over(month_window), -1), month)
    count_cols = monthly_active.columns[1:]
    all_months = (
        monthly_active.withColumn(
            "months", sequence(month, fill_end_month, expr("INTERVAL 1 MONTH"))
        )
        .select(*count_cols, posexplode("months").alias("months_later", "order_month"))
        .select(
            month,
            *(
                when(col("months_later") == 0, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )
    return all_months.withColumn(
        "n_lapsed", lag("n_active", 1, 0).over(month_window) - col("n_retained")
    )


def compute_rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the dataset's latest purchase), order count and revenue."""
    customers = materialize(
        purchases.groupBy(CUSTOMER_KEY).agg(
            F.max(truncate_to_day("order_purchase_ts")).alias("last_day"),
            count("*").alias("n_orders"),
            sum_or_zero("order_value").alias("revenue"),
        )
    )
    (latest_day,) = customers.agg(F.max(unix_date("last_day"))).first()
    recency = (lit(latest_day) - unix_date("last_day")).cast("long")
    return customers.select(
        CUSTOMER_KEY, recency.alias("recency_days"), "n_orders", "revenue"
    )


def compute_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value by quintile, from 1 (worst) to 5 (best).

    Outranking k fifths of customers is equivalent to exceeding the k-th quintile boundary. Comparing each customer
    with the twelve exact boundaries therefore avoids a global ranking. Ties get the same score.
    """
    rfm = compute_rfm_metrics(purchases)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("n_orders"),
        "m_score": col("revenue"),
    }

    def make_position_fn(quintile: int) -> Callable[[Column], Column]:
        return lambda n_customers: integer_divide(
            n_customers * quintile - 1, N_RFM_BUCKETS
        )

    positions = {
        f"fifth_{quintile}": make_position_fn(quintile)
        for quintile in range(1, N_RFM_BUCKETS)
    }
    metric_values = rfm.select(
        *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
    )
    boundaries = order_statistics(
        metric_values.unpivot([], list(metrics), "score", "merit"),
        ["score"],
        "merit",
        positions,
    )
    thresholds = {
        row.score: [row[name] for name in positions] for row in boundaries.collect()
    }
    return rfm.withColumns(
        {
            name: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )
