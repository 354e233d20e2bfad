"""DataFrame helpers for unioning, deduplicating and exploding rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    make_dt_interval,
    max_by,
    sequence,
    struct,
)

_NUMBERS_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into exactly one row, without a join."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key, with nulls sorting first.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        max_by(values, struct(*order_by)).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*").select(df.columns)


def explode_range(df: DataFrame, limit: Column, number: str) -> DataFrame:
    """Repeat each row for every ``number`` from 1 to its ``limit``, splitting very large ranges across tasks."""
    chunk_starts = sequence(lit(1), limit, lit(_NUMBERS_PER_CHUNK))
    chunks = df.filter(limit > 0).withColumn("_from", explode(chunk_starts))
    numbers = sequence(
        col("_from"), least(col("_from") + (_NUMBERS_PER_CHUNK - 1), limit)
    )
    return (
        chunks.repartition(shuffle_partition_count(df))
        .withColumn(number, explode(numbers))
        .drop("_from")
    )


def get_time_bounds(
    df: DataFrame, start_col: str, end_col: str
) -> tuple[Column, Column]:
    """Return the earliest ``start_col`` and the latest ``end_col`` as literals, so that a scan can skip files."""
    bounds = df.agg(
        F.min(start_col).cast("string"), F.max(end_col).cast("string")
    ).first()
    return tuple(lit(bound).cast("timestamp_ntz") for bound in bounds)


def time_range_filter(df: DataFrame, time_col: str, margin_hours: int = 0) -> Column:
    """Return a predicate for the time range of ``df``, extended by ``margin_hours`` on each side."""
    min_time, max_time = get_time_bounds(df, time_col, time_col)
    margin = make_dt_interval(hours=lit(margin_hours))
    return col(time_col).between(min_time - margin, max_time + margin)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
