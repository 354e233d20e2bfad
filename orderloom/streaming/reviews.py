"""Match a stream of deliveries to a stream of reviews answered shortly after delivery.

Without a watermark, a stream-stream join would keep unbounded state for both sides and process all of an order's
reviews in one task. Instead, both streams are appended to a single events table, and each micro-batch is matched to
events in the surrounding time range with a batch join, which Spark can split to handle skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from orderloom.models.sales import with_order_measures
from orderloom.models.statuses import filter_delivered
from orderloom.operators.frames import time_range_filter, union_all
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.redeliveries import deduplicate_batch
from orderloom.streaming.runner import start

EVENTS_TABLE = "live.deliveries_and_answers"
MATCHES_TABLE = "live.delivery_reviews"


def match_reviews(
    warehouse: Warehouse,
    orders: DataFrame,
    reviews: DataFrame,
    trigger_interval: str | None = None,
    within_hours: int = 168,
) -> StreamingQuery:
    """Append each distinct review answered at most ``within_hours`` hours after its order was delivered.

    Either side may arrive first. A match is emitted in the batch in which the second side arrives.
    """
    deliveries = with_order_measures(filter_delivered(orders)).select(
        "order_id",
        col("order_delivered_customer_ts").alias("happened_at"),
        "is_late_delivery",
    )
    review_events = reviews.select(
        "order_id",
        col("review_answer_timestamp").alias("happened_at"),
        "review_id",
        "review_score",
    )
    streams = [
        deliveries.withColumn("is_delivery", lit(True)),
        review_events.withColumn("is_delivery", lit(False)),
    ]
    events = warehouse.table(EVENTS_TABLE)
    matches = warehouse.table(MATCHES_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = deduplicate_batch(
            events, batch_df, batch_id, batch_df.columns, "happened_at"
        )
        events.append(
            new_events.withColumn("arrived_in", lit(batch_id).cast("long")), batch_id
        )
        candidates = events.read().filter(
            time_range_filter(
                events.read_batches([batch_id]), "happened_at", within_hours
            )
        )
        matches.append(_find_new_matches(batch_id, candidates, within_hours), batch_id)

    return start(
        matches,
        union_all(streams).dropna(subset="happened_at"),
        "append",
        process_batch,
        trigger_interval,
    )


def _find_new_matches(batch_id: int, events: DataFrame, within_hours: int) -> DataFrame:
    event_time = col("happened_at")
    is_new = col("arrived_in") == batch_id
    deliveries = events.filter("is_delivery").select(
        "order_id",
        event_time.alias("delivered_ts"),
        "is_late_delivery",
        is_new.alias("is_new_delivery"),
    )
    review_events = events.filter("NOT is_delivery").select(
        "order_id",
        "review_id",
        event_time.alias("answered_ts"),
        "review_score",
        is_new.alias("is_new_answer"),
    )
    deadline = col("delivered_ts") + make_dt_interval(hours=lit(within_hours))
    return (
        review_events.join(deliveries, "order_id")
        .filter(col("answered_ts").between(col("delivered_ts"), deadline))
        .filter("is_new_delivery OR is_new_answer")
        .drop("is_new_delivery", "is_new_answer")
    )
