"""Customer models: repeat purchase propensity and segmentation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from orderloom.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_ntz_literal,
)
from orderloom.ml.linear import fit_logistic
from orderloom.models.sales import filter_dated_orders, deduplicate_orders, with_person
from orderloom.sources.scratch import materialize

PROPENSITY_FEATURES = (
    "log_orders",
    "days_since_last",
    "log_days_since_last",
    "log_days_since_first",
)
SEGMENT_MEASURES = ("recency_days", "n_orders", "revenue")


def repeat_propensity(
    orders: DataFrame, customers: DataFrame, cutoff: datetime, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability of a repeat order within the horizon for each customer who ordered before the cutoff.

    The model is trained on a snapshot from one horizon earlier, whose labels were known at the cutoff.
    The returned ``bought_again`` is the actual outcome and is not used in the prediction.
    """
    purchase_ts = F.col("order_purchase_ts")
    horizon = timedelta(days=horizon_days)

    def build_snapshot(as_of: datetime) -> Column:
        as_of_ts = timestamp_ntz_literal(as_of)
        n_orders = count_if(purchase_ts < as_of_ts)
        age_days = when(
            purchase_ts < as_of_ts,
            micros_between(purchase_ts, as_of_ts) / (24 * MICROS_PER_HOUR),
        )
        return struct(
            n_orders.alias("n_orders_before"),
            bool_or(
                (purchase_ts >= as_of_ts)
                & (purchase_ts < timestamp_ntz_literal(as_of + horizon))
            ).alias("bought_again"),
            log(n_orders).alias("log_orders"),
            F.min(age_days).alias("days_since_last"),
            log1p(F.min(age_days)).alias("log_days_since_last"),
            log1p(F.max(age_days)).alias("log_days_since_first"),
        )

    snapshots = materialize(
        with_person(deduplicate_orders(filter_dated_orders(orders)), customers)
        .groupBy("customer_unique_id")
        .agg(
            build_snapshot(cutoff - horizon).alias("earlier"),
            build_snapshot(cutoff).alias("present"),
        )
    )
    train_df, scoring_df = (
        snapshots.select("customer_unique_id", f"{snapshot_col}.*").filter(
            F.col("n_orders_before") > 0
        )
        for snapshot_col in ("earlier", "present")
    )
    model = fit_logistic(train_df, PROPENSITY_FEATURES, F.col("bought_again"))
    return scoring_df.select(
        "customer_unique_id",
        "n_orders_before",
        "bought_again",
        model.probability().alias("repeat_probability"),
    )


def with_segments(rfm: DataFrame, n_segments: int = 5, seed: int = 2024) -> DataFrame:
    """Add a k-means ``segment`` based on each customer's recency, order count and revenue.

    The measures are heavily skewed, so they are log-transformed and standardized before clustering.
    """
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0)))
        for name in SEGMENT_MEASURES
    ]
    stats = rfm.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_cols, stats, strict=True)
        if varies
    ]
    if not scaled_cols:
        return rfm.withColumn("segment", lit(0))
    features_df = rfm.withColumn("features", array_to_vector(array(*scaled_cols)))
    # MLlib fails if k exceeds the number of distinct points.
    n_clusters = rfm.select(*scaled_cols).distinct().limit(n_segments).count()
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
