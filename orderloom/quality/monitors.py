"""Monitors for valid but suspicious data: stale sources, volume anomalies, price drift, outliers, spelling variants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    first,
    lit,
    log,
    lower,
    sqrt,
    struct,
    trim,
    when,
)

from orderloom.functions.dates import (
    MICROS_PER_HOUR,
    truncate_to_day,
    micros_between,
    month_index,
    timestamp_ntz_literal,
)
from orderloom.functions.money import integer_divide
from orderloom.models.dimensions import purchase_days
from orderloom.models.sales import (
    filter_dated_orders,
    delivered_orders,
    deduplicate_orders,
    with_lines,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import hot_keys, lookup_join, salted_join
from orderloom.operators.ordered import order_statistics
from orderloom.quality.data_tests import ERROR, PASS, WARN
from orderloom.sources.scratch import materialize

# The timestamp column used to measure each source's freshness.
SOURCE_TIMESTAMP_COLUMNS = {
    "raw_orders": "order_purchase_timestamp",
    "raw_reviews": "review_answer_timestamp",
    "raw_order_changes": "received_at",
}

# String columns that reports group or filter by, mapped to their tables.
LABEL_COLUMNS = {
    "order_status": "raw_orders",
    "customer_state": "raw_customers",
    "customer_city": "raw_customers",
    "product_category_name": "raw_products",
    "payment_type": "raw_payments",
}

PRICE_BAND_BOUNDARIES = (25, 50, 100, 200, 400)


def source_freshness(
    tables: Mapping[str, DataFrame],
    landed_records: DataFrame,
    as_of: datetime,
    warn_hours: int,
    error_hours: int,
) -> DataFrame:
    """Report the latest row's age per table and landed extract. Timestamps after ``as_of`` are counted separately."""
    as_of_ts = timestamp_ntz_literal(as_of)

    def build_metrics(ts: Column) -> list[Column]:
        return [
            F.max(when(ts <= as_of_ts, ts)).alias("latest_ts"),
            count_if(ts > as_of_ts).alias("n_future"),
            count_if(ts.isNull()).alias("n_undated"),
        ]

    source_metrics = [
        tables[name].agg(lit(name).alias("source_name"), *build_metrics(col(column)))
        for name, column in SOURCE_TIMESTAMP_COLUMNS.items()
    ]
    extracts = landed_records.groupBy(
        concat(lit("landed:"), "extract_name").alias("source_name")
    )
    source_metrics.append(extracts.agg(*build_metrics(col("landed_at"))))
    age = integer_divide(micros_between(col("latest_ts"), as_of_ts), MICROS_PER_HOUR)
    status = (
        when(age.isNull() | (age >= error_hours), ERROR)
        .when(age >= warn_hours, WARN)
        .otherwise(PASS)
    )
    return union_all(source_metrics).select(
        "source_name",
        "latest_ts",
        age.alias("age_hours"),
        "n_future",
        "n_undated",
        status.alias("status"),
    )


def check_daily_volume(
    orders: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Compare daily order counts to a trailing baseline. Zero-order days are included because they matter most."""
    daily_counts = (
        deduplicate_orders(filter_dated_orders(orders))
        .groupBy(truncate_to_day("order_purchase_ts").alias("date_day"))
        .count()
    )
    days = purchase_days(orders).join(daily_counts, "date_day", "left")
    days = days.select("date_day", coalesce("count", lit(0)).alias("n_orders"))
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of order volume.
    baseline_window = Window.orderBy("date_day").rowsBetween(-baseline_days, -1)
    has_baseline = F.count("*").over(baseline_window) == baseline_days
    # Square the z-score comparison and multiply out the denominators to keep the arithmetic exact.
    n = baseline_days
    count = col("n_orders").cast("decimal(15,0)")
    sum_counts = F.sum(count).over(baseline_window)
    sum_squares = F.sum(count * count).over(baseline_window)
    scaled_dev = count * n - sum_counts
    scaled_var = sum_squares * n - sum_counts * sum_counts
    return days.select(
        "date_day",
        "n_orders",
        when(has_baseline, sum_counts.cast("double") / n).alias("baseline_mean"),
        when(has_baseline, sqrt(scaled_var.cast("double") / (n * (n - 1)))).alias(
            "baseline_stddev"
        ),
        when(
            has_baseline,
            scaled_dev * scaled_dev * (n - 1) > scaled_var * (n * z_threshold**2),
        ).alias("is_anomaly"),
    )


def compute_price_drift(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    boundaries: Sequence[int] = PRICE_BAND_BOUNDARIES,
) -> DataFrame:
    """Compute the population stability index (PSI) of each category's prices between consecutive calendar months.

    Add-one smoothing prevents an empty price band from making the index infinite.
    """
    bands = range(len(boundaries) + 1)
    band = sum((col("item_price") >= boundary).cast("int") for boundary in boundaries)
    priced_items = items.filter(col("item_price").isNotNull()).withColumn("band", band)
    band_counts = (
        F.sum(when(col("band") == i, col("n_copies")).otherwise(0)) for i in bands
    )
    monthly_shares = (
        with_lines(
            delivered_orders(filter_dated_orders(orders)), priced_items, products
        )
        .groupBy("category", "order_month")
        .agg(
            F.sum("n_copies").alias("n_lines"),
            array(
                *(
                    (count + 1) / (F.sum("n_copies") + len(bands))
                    for count in band_counts
                )
            ).alias("shares"),
        )
    )
    previous_month_window = (
        Window.partitionBy("category")
        .orderBy(month_index("order_month"))
        .rangeBetween(-1, -1)
    )
    with_previous_month = monthly_shares.withColumns(
        {
            f"{name}_before": first(name).over(previous_month_window)
            for name in ("n_lines", "shares")
        }
    )
    shares = col("shares")
    previous_shares = col("shares_before")
    psi = sum(
        (shares[i] - previous_shares[i]) * log(shares[i] / previous_shares[i])
        for i in bands
    )
    return with_previous_month.filter(previous_shares.isNotNull()).select(
        "category", "order_month", "n_lines", "n_lines_before", psi.alias("psi")
    )


def find_price_outliers(
    items: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below their product's exact median price."""
    priced_items = items.dropna(subset=["product_id", "item_price"])
    median_positions = {
        "lower": lambda n: integer_divide(n - 1, 2),
        "upper": lambda n: integer_divide(n, 2),
    }
    price_counts = materialize(
        priced_items.groupBy("product_id", "item_price").agg(
            F.count("*").alias("n_lines")
        )
    )
    medians = order_statistics(
        price_counts, ["product_id"], "item_price", median_positions, weight="n_lines"
    ).select(
        "product_id",
        ((col("lower") + col("upper")) / 2).alias("median"),
        col("n_values").alias("n_product_lines"),
    )
    price = col("item_price")
    median = col("median")
    baselines = medians.filter((col("n_product_lines") >= min_lines) & (median > 0))
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    items_with_median = salted_join(
        priced_items, baselines, "product_id", hot_keys(items, "product_id")
    )
    return items_with_median.filter(direction.isNotNull()).select(
        "order_id",
        "order_item_id",
        "product_id",
        "item_price",
        median.cast("double").alias("median_price"),
        "n_product_lines",
        direction.alias("direction"),
    )


def find_spelling_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return labels that differ from their most frequent spelling only in case or leading/trailing spaces.

    Ties go to the spelling that sorts last. Labels are matched exactly everywhere, so each variant splits a
    report group or is missed by a filter.
    """
    labels = union_all(
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS spelling",
        )
        for column, table in LABEL_COLUMNS.items()
    )
    spellings = (
        labels.dropna().groupBy(labels.columns).agg(F.count("*").alias("n_rows"))
    )
    spellings = spellings.withColumn(
        "label", struct("column_name", lower(trim("spelling")))
    )
    most_frequent = spellings.groupBy("label").agg(
        F.max(struct("n_rows", "spelling")).alias("usual")
    )
    variants = lookup_join(spellings, most_frequent, "label").filter(
        col("spelling") != col("usual.spelling")
    )
    return variants.select(
        *labels.columns,
        "n_rows",
        col("usual.spelling").alias("usual_spelling"),
        col("usual.n_rows").alias("n_usual_rows"),
    )
