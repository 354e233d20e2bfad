"""Predict an order's delivery time and late delivery risk at purchase time.

Both models use four features available at checkout: the promised delivery days and the historical delay effects of
the customer's state, the order's slowest seller and the purchase month. The three effects are smoothed means over the
training orders. They are kept in a DataFrame and joined, since the number of sellers grows with the business.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    month,
    trim,
    when,
)

from orderloom.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_ntz_literal,
)
from orderloom.ml.linear import LinearModel, fit_least_squares, fit_logistic
from orderloom.models.sales import delivered_orders, with_account
from orderloom.operators.frames import union_all
from orderloom.operators.joins import hot_keys, salted_join
from orderloom.sources.scratch import materialize, materialized
from orderloom.sources.tables import Table

LATE_RISK_TABLE = "models.late_delivery_risk"
DELIVERY_DAYS_TABLE = "models.delivery_days"

FEATURES = ("promise", "state_effect", "seller_effect", "month_effect")
MAX_PREDICTED_DAYS = 3650

# Maps each factor to (measure to average, prior weight in orders for shrinking each level toward the global mean).
_FACTORS = {
    "state": ("log_days", 1),
    "seller": ("log_handling", 5),
    "month": ("log_overrun", 20),
}
# Sum measures as decimals so that effects do not depend on row order.
_DECIMAL_TYPE = "decimal(8,5)"


@dataclass(frozen=True)
class DeliveryModel:
    """A fitted model. ``effects`` has one ``effect`` per ``factor`` and ``level``, relative to the global mean."""

    effects: DataFrame
    mean_log_promise: float
    linear: LinearModel = LinearModel()

    def with_features(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        """Add the feature columns, imputing typical values for nulls. ``orders`` must include ``customer_state``."""
        max_seller_effects = (
            salted_join(
                items,
                self._effect("seller", "seller_id"),
                "seller_id",
                hot_keys(items, "seller_id"),
            )
            .groupBy("order_id")
            .agg(F.max("seller_effect").alias("seller_effect"))
        )
        enriched = orders.withColumns(_levels()).join(
            max_seller_effects, "order_id", "left"
        )
        for factor in _levels():
            enriched = enriched.join(self._effect(factor, factor), factor, "left")
        # Promised days grow with distance, so the promise and the state effect can be imputed from each other.
        promise = _log_promised_days() - self.mean_log_promise
        state = col("state_effect")
        imputed = enriched.withColumns(
            {
                "promise": coalesce(promise, state),
                "state_effect": coalesce(state, promise),
            }
        )
        return imputed.fillna(0.0, list(FEATURES))

    def save(self, table: Table) -> None:
        """Write the effects as table rows and the coefficients as table metadata in a single commit."""
        table.replace(
            self.effects,
            mean_log_promise=self.mean_log_promise,
            linear=asdict(self.linear),
        )

    @classmethod
    def load(cls, table: Table) -> DeliveryModel:
        metadata = table.current().notes
        return cls(
            table.read(),
            metadata["mean_log_promise"],
            LinearModel(**metadata["linear"]),
        )

    def _effect(self, factor: str, join_key: str) -> DataFrame:
        return (
            self.effects.filter(col("factor") == factor)
            .select("level", "effect")
            .toDF(join_key, f"{factor}_effect")
        )


def completed_deliveries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per delivered order with purchase and delivery timestamps, joined to its customer account."""
    timestamped_orders = orders.dropna(
        subset=["order_purchase_ts", "order_delivered_customer_ts"]
    )
    return with_account(delivered_orders(timestamped_orders), customers)


def delivered_before(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the orders whose delivery outcome was known at the cutoff."""
    return orders.filter(
        greatest("order_purchase_ts", "order_delivered_customer_ts")
        < timestamp_ntz_literal(cutoff)
    )


def purchased_since(orders: DataFrame, cutoff: datetime) -> DataFrame:
    return orders.filter(col("order_purchase_ts") >= timestamp_ntz_literal(cutoff))


def train_late_risk(deliveries: DataFrame, items: DataFrame) -> DeliveryModel:
    """Train a logistic regression model of late delivery on the output of ``completed_deliveries``."""
    return _train(deliveries, items, fit_logistic, col("is_late_delivery"))


def with_late_probability(
    model: DeliveryModel, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Add each order's ``late_probability``. ``orders`` must include ``customer_state``; no label is required."""
    probability = model.linear.probability().alias("late_probability")
    return model.with_features(orders, items).select(*orders.columns, probability)


def train_delivery_days(deliveries: DataFrame, items: DataFrame) -> DeliveryModel:
    """Train a regression on log delivery days, so that predictions track the median rather than the long tail."""
    return _train(
        deliveries, items, fit_least_squares, _clamped_log1p(col("delivery_days"))
    )


def with_predicted_days(
    model: DeliveryModel,
    orders: DataFrame,
    items: DataFrame,
    max_days: float = MAX_PREDICTED_DAYS,
) -> DataFrame:
    """Add each order's ``predicted_days``. ``orders`` must include ``customer_state``; no label is required.

    Predictions are capped at ``max_days`` to keep them finite for extreme promised delivery dates.
    """
    days = expm1(least(greatest(model.linear.value(), lit(0)), log1p(lit(max_days))))
    return model.with_features(orders, items).select(
        *orders.columns, days.alias("predicted_days")
    )


def _train(
    deliveries: DataFrame,
    items: DataFrame,
    fit: Callable[[DataFrame, Sequence[str], Column], LinearModel],
    label: Column,
) -> DeliveryModel:
    projected = deliveries.select(
        "order_id",
        "customer_state",
        "order_purchase_ts",
        "order_delivered_carrier_ts",
        "order_estimated_delivery_ts",
        "delivery_days",
        "is_late_delivery",
    )
    with materialized(
        items.sparkSession, projected.filter(label.isNotNull())
    ) as train_df:
        model = _fit_effects(train_df, items)
        return replace(
            model, linear=fit(model.with_features(train_df, items), FEATURES, label)
        )


def _fit_effects(train_df: DataFrame, items: DataFrame) -> DeliveryModel:
    log_days = _clamped_log1p(col("delivery_days"))
    handling_days = _days_until("order_delivered_carrier_ts")
    measures = {
        "log_days": log_days,
        "log_promise": _log_promised_days(),
        "log_overrun": log_days - _log_promised_days(),
        "log_handling": _clamped_log1p(handling_days),
    }
    measures_df = train_df.withColumns(
        _levels()
        | {name: value.cast(_DECIMAL_TYPE) for name, value in measures.items()}
    )
    means = (
        measures_df.agg(*(avg(name).alias(name) for name in measures)).fillna(0).first()
    )
    sellers = items.select("order_id", col("seller_id").alias("seller")).distinct()

    def compute_effects(factor: str) -> DataFrame:
        measure, prior_weight = _FACTORS[factor]
        df = (
            measures_df.join(sellers, "order_id") if factor == "seller" else measures_df
        )
        effect = F.sum(col(measure) - means[measure]).cast("double") / (
            count("*") + prior_weight
        )
        by_level = df.dropna(subset=[factor, measure]).groupBy(
            col(factor).alias("level")
        )
        return by_level.agg(lit(factor).alias("factor"), effect.alias("effect"))

    return DeliveryModel(
        materialize(union_all(map(compute_effects, _FACTORS))),
        float(means["log_promise"]),
    )


def _levels() -> dict[str, Column]:
    return {
        "state": trim("customer_state"),
        "month": month("order_purchase_ts").cast("string"),
    }


def _days_until(timestamp_col: str) -> Column:
    return micros_between(col("order_purchase_ts"), col(timestamp_col)) / (
        24 * MICROS_PER_HOUR
    )


def _log_promised_days() -> Column:
    return _clamped_log1p(_days_until("order_estimated_delivery_ts"))


def _clamped_log1p(days: Column) -> Column:
    return when(days < 0, 0.0).otherwise(log1p(days))
