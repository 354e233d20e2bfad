"""Gap-based sessionization of each unique customer's orders.

Spark's session windows require a watermark except in complete output mode, and a watermark would drop late
orders. Instead, the sessions table serves as the state, and each micro-batch is merged into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, window
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import truncate_to_month
from orderloom.models.sales import filter_dated_orders, with_person
from orderloom.operators.frames import get_time_bounds, union_all
from orderloom.operators.joins import lookup_join
from orderloom.sources.merge import merge_into
from orderloom.sources.scratch import materialized
from orderloom.sources.tables import Table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.redeliveries import deduplicate_batch
from orderloom.streaming.runner import start

CHECKOUTS_TABLE = "live.checkouts"
SESSIONS_TABLE = "live.checkout_sessions"
PERSON_KEY = "customer_unique_id"


def track_sessions(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    trigger_interval: str | None = None,
    gap_minutes: int = 60,
) -> StreamingQuery:
    """Maintain one row per session. A late-arriving order can extend an existing session or merge two sessions.

    The table records the last committed batch ID so that a replayed batch does not double-count orders.
    """
    checkouts = warehouse.table(CHECKOUTS_TABLE)
    sessions = warehouse.table(SESSIONS_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sessions.notes().get("batch_id") == batch_id:
            return
        checkouts.append(
            deduplicate_batch(
                checkouts, batch_df, batch_id, ["order_id"], "order_purchase_ts"
            ),
            batch_id,
        )
        new_orders = with_person(checkouts.read_batches([batch_id]), customers)
        _upsert_sessions(
            sessions,
            _build_partial_sessions(new_orders, gap_minutes),
            gap_minutes,
            batch_id,
        )

    return start(
        sessions,
        filter_dated_orders(orders).select(
            "order_id", "customer_id", "order_purchase_ts"
        ),
        "append",
        process_batch,
        trigger_interval,
    )


def _build_partial_sessions(orders: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate orders into tumbling windows the size of the session gap.

    A customer's orders in one window always belong to the same session. This leaves at most one row per customer
    and window, regardless of order volume.
    """
    return (
        orders.groupBy(
            PERSON_KEY, window("order_purchase_ts", f"{gap_minutes} minutes")
        )
        .agg(
            F.min("order_purchase_ts").alias("session_start"),
            F.max("order_purchase_ts").alias("session_end"),
            count("*").alias("n_orders"),
        )
        .drop("window")
    )


def _upsert_sessions(
    table: Table, partial_sessions: DataFrame, gap_minutes: int, batch_id: int
) -> None:
    gap = make_dt_interval(mins=lit(gap_minutes))
    if not table.exists():
        table.replace(
            _merge_sessions(partial_sessions, gap), "month", batch_id=batch_id
        )
        return
    with materialized(table.spark, partial_sessions) as new_sessions:
        time_bounds = new_sessions.groupBy(PERSON_KEY).agg(
            F.min("session_start").alias("earliest"),
            F.max("session_end").alias("latest"),
        )
        candidates = table.read().filter(
            _is_within_gap(
                *get_time_bounds(new_sessions, "session_start", "session_end"), gap
            )
        )
        is_affected = _is_within_gap(col("earliest"), col("latest"), gap)
        with (
            materialized(
                table.spark,
                lookup_join(candidates, time_bounds, PERSON_KEY).filter(is_affected),
            ) as affected,
            materialized(
                table.spark, _merge_sessions(union_all([new_sessions, affected]), gap)
            ) as merged,
        ):
            merge_into(
                table,
                merged,
                [PERSON_KEY, "session_start", "month"],
                "month",
                remove=affected,
                batch_id=batch_id,
            )


def _is_within_gap(earliest: Column, latest: Column, gap: Column) -> Column:
    return (col("session_end") >= earliest - gap) & (
        col("session_start") <= latest + gap
    )


def _merge_sessions(sessions: DataFrame, gap: Column) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``gap`` apart."""
    window_spec = Window.partitionBy(PERSON_KEY).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "follows_pause", col("session_start") > max_previous_end + gap
        )
        .withColumn("session", count_if("follows_pause").over(window_spec))
        .groupBy(PERSON_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_orders").alias("n_orders"),
        )
        .drop("session")
        .withColumn("month", truncate_to_month("session_start"))
    )
