"""Order fulfilment analytics, from purchase to delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from orderloom.functions.dates import MICROS_PER_HOUR, truncate_to_day, micros_between
from orderloom.functions.money import ratio
from orderloom.models.dimensions import purchase_period
from orderloom.models.sales import (
    filter_dated_orders,
    delivered_orders,
    deduplicate_orders,
    with_account,
    with_order_measures,
)
from orderloom.models.statuses import DELIVERED, LOST_STATUSES, OPEN_STATUSES
from orderloom.operators.ordered import percentiles
from orderloom.sources.scratch import materialize

# Start and end timestamp columns for each delivery stage.
STAGES = {
    "approval": ("order_purchase_ts", "order_approved_ts"),
    "handling": ("order_approved_ts", "order_delivered_carrier_ts"),
    "transit": ("order_delivered_carrier_ts", "order_delivered_customer_ts"),
    "total": ("order_purchase_ts", "order_delivered_customer_ts"),
}
STAGE_PERCENTILES = (50, 90, 99)


def compute_fulfilment_funnel(orders: DataFrame) -> DataFrame:
    """Count the orders that reached each stage, by purchase month. Reaching a stage implies all earlier stages."""
    is_delivered = col("order_delivered_customer_ts").isNotNull()
    is_shipped = is_delivered | col("order_delivered_carrier_ts").isNotNull()
    is_approved = is_shipped | col("order_approved_ts").isNotNull()
    return (
        with_order_measures(deduplicate_orders(orders))
        .groupBy("order_month")
        .agg(
            count("*").alias("n_orders"),
            count_if(is_approved).alias("n_approved"),
            count_if(is_shipped).alias("n_shipped"),
            count_if(is_delivered).alias("n_delivered"),
            count_if(col("order_status").isin(*LOST_STATUSES)).alias("n_lost"),
            ratio(count_if(is_delivered), count("*")).alias("delivered_share"),
        )
    )


def compute_stage_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact duration percentiles in hours by state and delivery stage, excluding negative durations."""
    duration_cols = (
        micros_between(col(start), col(end)).alias(stage)
        for stage, (start, end) in STAGES.items()
    )
    per_order = materialize(
        with_account(delivered_orders(orders), customers).select(
            "customer_state", *duration_cols
        )
    )
    durations = per_order.unpivot(
        "customer_state", list(STAGES), "stage", "micros"
    ).filter(col("micros") >= 0)
    return percentiles(
        durations, ["customer_state", "stage"], "micros", STAGE_PERCENTILES
    ).select(
        "customer_state",
        "stage",
        col("n_values").alias("n_orders"),
        *(
            (col(f"p{percent}") / MICROS_PER_HOUR).alias(f"p{percent}_hours")
            for percent in STAGE_PERCENTILES
        ),
    )


def compute_open_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open orders, and those past their estimated delivery date, by day and state.

    To avoid exploding orders into one row per open day, each order emits +1 and -1 deltas. These are
    aggregated by state and day, and a running total over that small result gives the backlog.
    """
    status = col("order_status")
    delivery_day = truncate_to_day("order_delivered_customer_ts")
    eligible_orders = filter_dated_orders(orders).filter(
        status.isin(*OPEN_STATUSES) | ((status == DELIVERED) & delivery_day.isNotNull())
    )
    purchase_day = truncate_to_day("order_purchase_ts")
    due_day = truncate_to_day("order_estimated_delivery_ts")
    overdue_start = when(
        due_day.isNotNull(), greatest(purchase_day, date_add(due_day, 1))
    )

    def build_deltas(start_day: Column, is_overdue: bool) -> list[Column]:
        is_valid_interval = start_day.isNotNull() & (
            delivery_day.isNull() | (delivery_day > start_day)
        )
        overdue_flag = lit(is_overdue).alias("is_overdue")
        return [
            struct(
                when(is_valid_interval, day).alias("day"),
                lit(delta).alias("step"),
                overdue_flag,
            )
            for day, delta in ((start_day, 1), (delivery_day, -1))
        ]

    daily_deltas = (
        with_account(deduplicate_orders(eligible_orders), customers)
        .select(
            "customer_state",
            inline(
                array(
                    *build_deltas(purchase_day, False),
                    *build_deltas(overdue_start, True),
                )
            ),
        )
        .filter(col("day").isNotNull())
        .groupBy("customer_state", "day")
        .agg(
            F.sum(when(~col("is_overdue"), col("step")).otherwise(0)).alias(
                "open_step"
            ),
            F.sum(when(col("is_overdue"), col("step")).otherwise(0)).alias(
                "overdue_step"
            ),
        )
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    last_day = purchase_period(orders).select("last_day").scalar()
    backlog = daily_deltas.withColumns(
        {
            "n_open": F.sum("open_step").over(state_window),
            "n_overdue": F.sum("overdue_step").over(state_window),
            "next_step": lead("day").over(state_window),
        }
    ).withColumn("until", least(date_sub("next_step", 1), last_day))
    return backlog.filter((col("n_open") > 0) & (col("day") <= col("until"))).select(
        explode(sequence("day", "until")).alias("date_day"),
        "customer_state",
        "n_open",
        "n_overdue",
    )
