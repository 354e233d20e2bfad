"""Exact ranks, running totals and percentiles that never sort a whole group in one task.

A window sorts each of its partitions in a single task. These operators split the sort order into blocks instead.
Each block is sorted independently, and a second, small window over one summary row per block computes its
offset from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from orderloom.functions.money import integer_divide
from orderloom.operators.joins import lookup_join, null_safe_join
from orderloom.sources.scratch import materialize

_BLOCKS_PER_E_FOLD = 1000


def magnitude_block(value: Column) -> Column:
    """Return a log-scale block number that is non-decreasing in ``value``, with blocks about 0.1% wide.

    Equal values share a block, so aggregate them into one row first.
    """
    double_value = value.cast("double")
    return floor(signum(double_value) * log1p(F.abs(double_value)) * _BLOCKS_PER_E_FOLD)


def with_range_block(
    df: DataFrame, order_by: Sequence[Column], block_col: str
) -> DataFrame:
    """Add ``block_col`` by range-partitioning any sort order into blocks of roughly equal size.

    Range boundaries are sampled, so the result is materialized: every consumer must see the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(block_col, spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column],
    block: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each amount add ``<name>_before``, its sum over the group's preceding rows, and ``<name>_overall``.

    ``order_by`` must have no ties within a group, and ``block`` must be non-decreasing in that order.
    """
    with_block = df.withColumn("_block", block)
    across_blocks = Window.partitionBy(*group_by).orderBy("_block")
    whole_group = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        with_block.groupBy(*group_by, "_block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group_by,
            "_block",
            *(
                _sum_before(col(name), across_blocks).alias(f"{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(whole_group).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    within_block = Window.partitionBy(*group_by, "_block").orderBy(*order_by)
    return (
        null_safe_join(with_block, offsets, [*group_by, "_block"])
        .withColumns(
            {
                f"{name}_before": col(f"{name}_before")
                + _sum_before(amount, within_block)
                for name, amount in amounts.items()
            }
        )
        .drop("_block")
    )


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows with a greater non-null ``value_col``. ``df`` is read twice."""
    histogram = df.groupBy(value_col).agg(F.count("*").alias("_equal"))
    totals = running_totals(
        histogram,
        {"n": col("_equal")},
        [desc(value_col)],
        -magnitude_block(col(value_col)),
    )
    return lookup_join(
        df, totals.select(value_col, (col("n_before") + 1).alias(rank_col)), value_col
    )


def order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return ``n_values`` and the values at the given positions among each group's sorted non-null values.

    ``positions`` maps each output column to a function from the group size to a zero-based position.
    ``weight`` names a frequency column: the number of equal values a row represents. ``df`` is read twice: to count
    the values in each block, and to sort the few blocks that contain a requested position.
    """
    count = (F.sum(weight) if weight else F.count("*")).alias("count")
    contains_position = {
        name: (position_fn(col("n_values")) - col("_before")).between(
            0, col("count") - 1
        )
        for name, position_fn in positions.items()
    }
    with_block = df.dropna(subset=value_col).withColumn(
        "_block", magnitude_block(col(value_col))
    )
    blocks = (
        with_block.groupBy(*group_by, "_block")
        .agg(count)
        .withColumn(
            "_before",
            _sum_before(col("count"), Window.partitionBy(*group_by).orderBy("_block")),
        )
        .withColumn("n_values", F.sum("count").over(Window.partitionBy(*group_by)))
    )
    target_blocks = materialize(
        blocks.filter(reduce(or_, contains_position.values())).drop("count")
    )
    within_block = Window.partitionBy(*group_by, "_block").orderBy(value_col)
    return (
        null_safe_join(with_block, target_blocks, [*group_by, "_block"])
        .groupBy(*target_blocks.columns, value_col)
        .agg(count)
        .withColumn("_before", col("_before") + _sum_before(col("count"), within_block))
        .groupBy(*group_by, "n_values")
        .agg(
            *(
                F.max(when(contains_position[name], col(value_col))).alias(name)
                for name in positions
            )
        )
    )


def percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``n_values`` and the exact, linearly interpolated percentiles ``p<percent>`` for each group."""

    def make_position_fn(percent: int, upper: bool) -> Callable[[Column], Column]:
        return lambda size: integer_divide(
            (size - 1) * percent + (99 if upper else 0), 100
        )

    def interpolate(percent: int) -> Column:
        lower_value = col(f"below_{percent}")
        upper_value = col(f"above_{percent}")
        return lower_value + (upper_value - lower_value) * (
            (col("n_values") - 1) * percent % 100 / 100
        )

    positions = {
        f"below_{percent}": make_position_fn(percent, upper=False)
        for percent in percents
    }
    positions |= {
        f"above_{percent}": make_position_fn(percent, upper=True)
        for percent in percents
    }
    return order_statistics(df, group_by, value_col, positions).select(
        *group_by,
        "n_values",
        *(interpolate(percent).alias(f"p{percent}") for percent in percents),
    )


def _sum_before(amount: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
