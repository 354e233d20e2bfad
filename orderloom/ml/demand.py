"""Forecast daily orders as a linear trend with multiplicative weekly seasonality, allocated top-down to states.

Most states have too few orders for their own model, so a single model is fitted to the daily totals. Spark aggregates
the orders to one total per day; only the fit runs on the driver.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit, posexplode

from orderloom.functions.dates import date_literal, truncate_to_day
from orderloom.models.sales import filter_dated_orders, deduplicate_orders, with_account
from orderloom.operators.joins import null_safe_join
from orderloom.sources.scratch import materialize

HALF_LIFE_DAYS = 120
# Shrink the slope with a prior of this many zero-trend days, to avoid extrapolating noise from a short history.
_FLAT_PRIOR_DAYS = 56
# Days more than this many standard deviations from the initial fit (e.g. sales, outages) are excluded from the refit.
_OUTLIER_DEVIATIONS = 4


def forecast_daily_orders(
    orders: DataFrame,
    customers: DataFrame,
    start: date,
    n_days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual daily orders for ``n_days`` from ``start``, for each state with earlier orders.

    All earlier orders are used, weighted by exponential decay with a half-life of ``half_life_days``.
    """
    offset = col("offset")
    counts = materialize(
        with_account(deduplicate_orders(filter_dated_orders(orders)), customers)
        .groupBy(
            "customer_state",
            datediff(truncate_to_day("order_purchase_ts"), date_literal(start)).alias(
                "offset"
            ),
        )
        .agg(F.count("*").alias("actual_orders"))
    )
    past_counts = counts.filter(offset < 0)
    daily_totals = dict(
        past_counts.groupBy(offset).agg(F.sum("actual_orders")).collect()
    )
    history = np.array(
        [daily_totals.get(day, 0) for day in range(min(daily_totals, default=-1), 0)],
        dtype=float,
    )
    forecast = lit(extrapolate(history, n_days, half_life_days).tolist())

    weighted_orders = F.sum(col("actual_orders") * F.pow(2.0, offset / half_life_days))
    weighted_total = (
        sum(count * 2 ** (day / half_life_days) for day, count in daily_totals.items())
        or 1
    )
    shares = past_counts.groupBy("customer_state").agg(
        F.round(weighted_orders / weighted_total, 12).alias("share")
    )
    forecast_df = shares.select(
        "customer_state", "share", posexplode(forecast).alias("offset", "total")
    )
    return null_safe_join(
        forecast_df, counts, ["customer_state", "offset"], "left"
    ).select(
        "customer_state",
        date_add(date_literal(start), offset).alias("date_day"),
        coalesce("actual_orders", lit(0)).alias("actual_orders"),
        (col("total") * col("share")).alias("forecast_orders"),
    )


def extrapolate(
    history: np.ndarray, n_days: int, half_life_days: float = HALF_LIFE_DAYS
) -> np.ndarray:
    """Forecast the next ``n_days`` values of a series of consecutive daily counts."""
    days = np.arange(len(history) + n_days)
    fitted = _fit_seasonal_trend(days[: len(history)], history, days, half_life_days)[
        : len(history)
    ]
    # Square roots stabilize the variance of counts; 1.48 * median absolute deviation estimates the standard deviation.
    abs_residuals = np.abs(np.sqrt(history) - np.sqrt(fitted))
    inlier_days = np.flatnonzero(
        abs_residuals <= _OUTLIER_DEVIATIONS * max(1.48 * np.median(abs_residuals), 0.5)
    )
    return _fit_seasonal_trend(inlier_days, history[inlier_days], days, half_life_days)[
        len(history) :
    ]


def _fit_seasonal_trend(
    train_days: np.ndarray, counts: np.ndarray, days: np.ndarray, half_life: float
) -> np.ndarray:
    weights = 2.0 ** ((train_days - train_days.max()) / half_life)
    mean_day = np.average(train_days, weights=weights)
    level = np.average(counts, weights=weights)
    sum_sq_dev = weights @ (train_days - mean_day) ** 2 + _FLAT_PRIOR_DAYS**3 / 12
    slope = weights @ ((train_days - mean_day) * (counts - level)) / sum_sq_dev
    trend = (level + slope * (days - mean_day)).clip(min=0)
    observed, expected = (
        np.bincount(train_days % 7, weights * values, minlength=7)
        for values in (counts, trend[train_days])
    )
    return trend * ((observed + 1) / (expected + 1))[days % 7]
