"""Approximate distinct counts, quantiles and heavy hitters using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    grouping_id,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from orderloom.functions.dates import truncate_to_day
from orderloom.functions.sketches import estimate_distinct_count, build_hll_sketch
from orderloom.models.dimensions import purchase_period
from orderloom.models.sales import (
    filter_dated_orders,
    delivered_orders,
    deduplicate_orders,
    with_order_measures,
    with_order_value,
    with_person,
)
from orderloom.models.statuses import filter_delivered
from orderloom.operators.frames import union_all
from orderloom.operators.joins import hot_keys

ORDER_VALUE_PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.03% of all rows.
_MAX_ITEMS_TRACKED = 10_000
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of buyers with a delivered order, by month and state."""
    return (
        with_person(
            with_order_measures(filter_delivered(orders)),
            customers,
            hot_keys(orders, "customer_id"),
        )
        .groupBy("order_month", "customer_state")
        .agg(build_hll_sketch("customer_unique_id").alias("buyers"))
    )


def estimate_unique_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and state (``grouping_level`` 0), month (1), state (2) and overall (3)."""
    cube = sketches.cube("order_month", "customer_state").agg(
        grouping_id().cast("int").alias("grouping_level"),
        estimate_distinct_count("buyers").alias("approx_customers"),
    )
    return cube.select(
        "grouping_level", "order_month", "customer_state", "approx_customers"
    )


def estimate_active_buyers(
    orders: DataFrame, customers: DataFrame, window_sizes: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Count daily orders from known buyers and estimate distinct buyers over each trailing window of days.

    Dates are bucketed into periods of the window size. A trailing window is a suffix of one period plus a prefix
    of the next, so it merges two cumulative sketches instead of one sketch per day.
    """
    day = col("date_day")
    window_size = col("span")
    period_window = Window.partitionBy(window_size, floor(unix_date(day) / window_size))
    cumulative = (
        _build_daily_buyer_sketches(orders, customers, lead_days=max(window_sizes))
        .withColumn("span", explode(lit(list(window_sizes))))
        .withColumn("head", hll_union_agg("buyers").over(period_window.orderBy(day)))
        .withColumn(
            "tail", hll_union_agg("buyers").over(period_window.orderBy(day.desc()))
        )
    )

    def build_partial(window_end: Column, sketch_col: str, n_orders: Column) -> Column:
        return struct(
            window_end.alias("date_day"),
            col(sketch_col).alias("buyers"),
            n_orders.alias("n_orders"),
        )

    partials = array(
        build_partial(day, "head", col("n_orders")),
        build_partial(date_add(day, window_size - 1), "tail", lit(None)),
    )
    estimates = (
        estimate_distinct_count(when(window_size == n, col("buyers"))).alias(
            f"approx_active_{n}d"
        )
        for n in window_sizes
    )
    combined = (
        cumulative.select(window_size, inline(partials))
        .groupBy(day)
        .agg(F.max("n_orders").alias("n_orders"), *estimates)
    )
    return combined.filter(col("n_orders").isNotNull())


def _build_daily_buyer_sketches(
    orders: DataFrame, customers: DataFrame, lead_days: int
) -> DataFrame:
    """Return ``n_orders`` and a ``buyers`` sketch for each day.

    The earliest windows start before the first purchase, so prepend ``lead_days`` empty days with null ``n_orders``.
    """
    purchases = with_person(deduplicate_orders(filter_dated_orders(orders)), customers)
    date_spine = purchase_period(orders).withColumn(
        "date_day", explode(sequence(date_sub("first_day", lead_days), "last_day"))
    )
    n_orders = when(col("date_day") >= F.max("first_day"), count("order_id"))
    return (
        union_all(
            [
                purchases.withColumn("date_day", truncate_to_day("order_purchase_ts")),
                date_spine,
            ]
        )
        .groupBy("date_day")
        .agg(
            n_orders.alias("n_orders"),
            build_hll_sketch("customer_unique_id").alias("buyers"),
        )
    )


def estimate_order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate monthly order value quantiles. Each result is an observed value, with no interpolation."""
    probabilities = [percent / 100 for percent in ORDER_VALUE_PERCENTILES]
    quantiles = percentile_approx("order_value", probabilities, _QUANTILE_ACCURACY)
    return (
        with_order_value(delivered_orders(orders), items)
        .filter(col("order_value").isNotNull())
        .groupBy("order_month")
        .agg(
            count("*").alias("n_orders"),
            *(
                quantiles[index].alias(f"p{percent}_value")
                for index, percent in enumerate(ORDER_VALUE_PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values that make up roughly ``min_share`` or more of a string column's non-null rows, in one scan.

    Only frequent-items sketches are shuffled. At the default threshold, their error bound guarantees that values
    in at least 0.5% of rows are included and values in less than 0.4% are excluded.
    """
    sketches = (
        df.unpivot([], list(columns), "key_column", "value")
        .filter(col("value").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_column", "merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED}) AS summary"),
        )
        .groupBy("key_column")
        .agg(
            F.sum("n").alias("n_total"),
            expr(f"approx_top_k_combine(summary, {_MAX_ITEMS_TRACKED}) AS summary"),
        )
    )
    max_candidates = lit(math.ceil(1 / min_share))
    top_k = call_function("approx_top_k_estimate", col("summary"), max_candidates)
    candidates = sketches.select(
        "key_column", inline(top_k).alias("key_value", "approx_lines"), "n_total"
    )
    return candidates.filter(col("approx_lines") >= col("n_total") * min_share)
