"""Predict product categories from size, weight and price using Gaussian naive Bayes.

Products are hashed into folds by id, and each fold is classified by a model trained on the other folds. This prevents
label leakage, so each prediction is an independent check of the known category. The model needs only a few sums per
category, so all folds are trained in one aggregation and products with missing measures are scored on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    try_divide,
    when,
)

from orderloom.sources.scratch import materialize

SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
MEASURES = (*SIZES, "item_price")
N_FOLDS = 5

# Log-transformed measures are stored as integer hundredths, so their sums are exact and deterministic.
_LOG_SCALE = 100
# Each category's variance is shrunk toward the pooled variance, with a prior weight of this many products.
_PRIOR_PRODUCTS = 10
_TIE_BREAK = 1e-9


def suggest_categories(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product's ``known_category`` (null if unlabeled) and ``predicted_category``."""
    prices = items.groupBy("product_id").agg(
        avg(_scaled_log("item_price")).cast("long").alias("item_price")
    )
    features_df = materialize(
        products.join(prices, "product_id", "left").select(
            "product_id",
            when(
                col("product_category_name").isNotNull(), col("category_english")
            ).alias("known_category"),
            pmod(F.hash("product_id"), lit(N_FOLDS)).alias("fold"),
            *(_scaled_log(name).alias(name) for name in SIZES),
            "item_price",
        )
    )
    class_stats = materialize(_class_stats_by_fold(features_df))
    log_posterior = (
        col("log_prior")
        - sum(map(_negative_log_likelihood, MEASURES)) / 2
        - col("class_number") * _TIE_BREAK
    )
    predictions = (
        features_df.join(class_stats, "fold", "left")
        .groupBy("product_id", "known_category", "fold")
        .agg(max_by("class_number", log_posterior).alias("class_number"))
        .join(
            class_stats.select("fold", "class_number", "category"),
            ["fold", "class_number"],
            "left",
        )
    )
    predicted_category = coalesce("category", _fallback_category(features_df))
    return predictions.select(
        "product_id", "known_category", predicted_category.alias("predicted_category")
    )


def _negative_log_likelihood(measure: str) -> Column:
    """Return twice the negative log-likelihood of a measure given a category, or 0 if the measure is missing."""
    deviation = col(measure) - col(f"{measure}_mean")
    return coalesce(
        deviation * deviation / col(f"{measure}_variance")
        + col(f"{measure}_log_variance"),
        lit(0),
    )


def _class_stats_by_fold(features_df: DataFrame) -> DataFrame:
    """Compute the out-of-fold prior and per-measure mean and variance for each fold and category."""
    sum_exprs = {"n_products": lit(1)}
    for name in MEASURES:
        value = col(name)
        sum_exprs |= {
            f"{name}_n": value.isNotNull().cast("long"),
            f"{name}_sum": value,
            f"{name}_squares": value * value,
        }
    other_folds = array_except(lit(list(range(N_FOLDS))), array("fold"))
    out_of_fold_sums = (
        features_df.filter(col("known_category").isNotNull())
        .groupBy(col("known_category").alias("category"), "fold")
        .agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
        .withColumn("fold", explode(other_folds))
        .groupBy("category", "fold")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).cast("double").alias(name)
                for name in sum_exprs
            )
        )
    )
    ordered_window = Window.partitionBy("fold").orderBy("category")
    fold_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def pooled_ratio(numerator: Column, denominator: Column) -> Column:
        return try_divide(
            F.sum(numerator).over(fold_window), F.sum(denominator).over(fold_window)
        )

    columns = [
        row_number().over(ordered_window).alias("class_number"),
        log("n_products").alias("log_prior"),
    ]
    for name in MEASURES:
        n, total, sum_squares = (
            col(f"{name}_{suffix}") for suffix in ("n", "sum", "squares")
        )
        sum_sq_dev = sum_squares - total * total / greatest(n, lit(1))
        dof = greatest(n - 1, lit(0))
        pooled_var = greatest(pooled_ratio(sum_sq_dev, dof), lit(1.0))
        columns.append(
            coalesce(try_divide(total, n), pooled_ratio(total, n)).alias(f"{name}_mean")
        )
        columns.append(
            (
                (sum_sq_dev + pooled_var * _PRIOR_PRODUCTS) / (dof + _PRIOR_PRODUCTS)
            ).alias(f"{name}_variance")
        )
    class_stats = out_of_fold_sums.select("fold", "category", *columns)
    return class_stats.withColumns(
        {f"{name}_log_variance": log(f"{name}_variance") for name in MEASURES}
    )


def _fallback_category(features_df: DataFrame) -> Column:
    """Fall back to another product's category, where possible, when all labeled products are in a single fold."""
    labeled_rows = (
        features_df.filter(col("known_category").isNotNull())
        .orderBy("product_id")
        .take(2)
    )
    if not labeled_rows:
        return lit(None)
    first, second = labeled_rows[0], labeled_rows[-1]
    return when(col("product_id") == first.product_id, second.known_category).otherwise(
        first.known_category
    )


def _scaled_log(measure: str) -> Column:
    """Return the log of a measure as a fixed-point integer, or null if the measure is missing or not positive."""
    return (log(measure) * _LOG_SCALE).cast("long")
