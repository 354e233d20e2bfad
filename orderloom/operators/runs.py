"""Collapse a sequence of states into validity intervals for slowly changing dimensions (SCD Type 2).

One window per key would send a key with a very long history to a single task. Instead, changes are detected
within each (key, hour), and the per-key window that resolves runs across hour boundaries only processes one
summary row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from orderloom.functions.dates import truncate_to_day

_NULL_HOUR_SENTINEL = -(2**31)


def state_intervals(
    events: DataFrame,
    key_col: str,
    time_col: str,
    state_cols: Sequence[str],
    is_gap: Column | None = None,
) -> DataFrame:
    """Return one row per run of a key's consecutive events with the same ``state_cols``, using null-safe equality.

    ``events`` must have one row per non-null key and time; a null time sorts first. Events for which ``is_gap`` is
    true close the current interval without opening a new one. The result has the key, a 1-based ``version``, the
    state columns, ``valid_from``, ``valid_to`` (null while the interval is open), ``is_current`` and ``n_events``.
    """
    is_present = lit(True) if is_gap is None else ~is_gap
    state_values = (when(is_present, col(name)).alias(name) for name in state_cols)
    within_hour = Window.partitionBy(key_col, "hour").orderBy("time")
    flagged_events = events.select(
        key_col,
        col(time_col).alias("time"),
        coalesce(
            unix_date(truncate_to_day(time_col)) * 24 + hour(time_col),
            lit(_NULL_HOUR_SENTINEL),
        ).alias("hour"),
        struct(is_present.alias("present"), *state_values).alias("state"),
    ).withColumns(
        {
            "position": row_number().over(within_hour).cast("long"),
            # Null for the first event of an hour, whose predecessor is in an earlier hour.
            "starts_run": col("state") != lag("state").over(within_hour),
        }
    )
    run_starts = (
        flagged_events.filter(coalesce("starts_run", lit(True)))
        .join(_resolve_hour_boundaries(flagged_events, key_col), [key_col, "hour"])
        .filter(coalesce("starts_run", "first_starts_run"))
        .withColumn(
            "start", _run_start(col("events_before") + col("position"), col("time"))
        )
    )
    versioned_runs = run_starts.withColumns(
        {
            "version": (
                col("versions_before") + count_if("state.present").over(within_hour)
            ).cast("int"),
            "end": coalesce(lead("start").over(within_hour), "next_start"),
        }
    )
    return versioned_runs.filter("state.present").select(
        key_col,
        "version",
        *(f"state.{name}" for name in state_cols),
        col("time").alias("valid_from"),
        col("end.time").alias("valid_to"),
        col("end.time").isNull().alias("is_current"),
        (col("end.position") - col("start.position")).alias("n_events"),
    )


def _resolve_hour_boundaries(flagged_events: DataFrame, key_col: str) -> DataFrame:
    """For each (key, hour), return whether it opens a run, its event and version offsets, and the next run's start."""
    hourly_summary = flagged_events.groupBy(key_col, "hour").agg(
        count("*").alias("n_events"),
        F.min("time").alias("first_time"),
        min_by("state", "position").alias("first_state"),
        max_by("state", "position").alias("last_state"),
        count_if(col("starts_run") & col("state.present")).alias("n_inner_versions"),
        F.min(when(col("starts_run"), _run_start(col("position"), col("time")))).alias(
            "inner"
        ),
    )
    across_hours = Window.partitionBy(key_col).orderBy("hour")
    preceding_hours = across_hours.rowsBetween(Window.unboundedPreceding, -1)
    following_hours = (
        Window.partitionBy(key_col)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_starts_run = col("first_starts_run")
    events_before = col("events_before")
    n_versions = col("n_inner_versions") + (
        first_starts_run & col("first_state.present")
    ).cast("long")
    first_start = when(
        first_starts_run, _run_start(events_before + 1, col("first_time"))
    ).when(
        col("inner").isNotNull(),
        _run_start(events_before + col("inner.position"), col("inner.time")),
    )
    events_after = coalesce(F.sum("n_events").over(following_hours), lit(0))
    open_end = _run_start(events_before + col("n_events") + events_after + 1, lit(None))
    return hourly_summary.withColumns(
        {
            "first_starts_run": ~col("first_state").eqNullSafe(
                lag("last_state").over(across_hours)
            ),
            "events_before": coalesce(F.sum("n_events").over(preceding_hours), lit(0)),
        }
    ).select(
        key_col,
        "hour",
        first_starts_run,
        events_before,
        coalesce(F.sum(n_versions).over(preceding_hours), lit(0)).alias(
            "versions_before"
        ),
        coalesce(F.min(first_start).over(following_hours), open_end).alias(
            "next_start"
        ),
    )


def _run_start(position: Column, time: Column) -> Column:
    return struct(position.alias("position"), time.alias("time"))
