"""Skew-aware joins that spread a hot key over many tasks. None forces a broadcast; Spark decides by size.

Stored tables are checked for hot keys and salted. Adaptive query execution (AQE) is not enough for them: it
measures skew in compressed bytes, and large numbers of exact duplicates compress to almost nothing.

Intermediate results have no such duplicates and would be expensive to check, so their joins are left to AQE.
It splits a skewed join only if both sides come directly from a shuffle, which a side that was just aggregated
by the join key does not. ``lookup_join`` and ``null_safe_join`` reintroduce that shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from orderloom.operators.frames import unused_column_name, shuffle_partition_count

# A key is hot if its row count, estimated from a sample, reaches this threshold.
HOT_KEY_ROWS = 100_000
SAMPLED_SHARE = 0.001
# Limit how many rows salting adds to a lookup table. Any further key has under 1% of the rows and is not salted.
MAX_HOT_KEYS = 100
MAX_SALT_BUCKETS = 2000
# Below this key column size, the join itself is faster than hot key detection.
MIN_KEY_BYTES = 4 * 2**20


def is_large(rows: DataFrame, on: str) -> bool:
    """Return whether the join is worth optimizing, based on the key column's size in ``explain("cost")``."""
    plan = rows.select(on)._jdf.queryExecution().optimizedPlan()
    return int(str(plan.stats().sizeInBytes())) >= MIN_KEY_BYTES


def hot_keys(rows: DataFrame, on: str) -> list:
    """Detect hot keys, including null, by sampling. Only the key column is read."""
    if not is_large(rows, on):
        return []
    sample_counts = rows.select(on).sample(SAMPLED_SHARE, seed=0).groupBy(on).count()
    hot_counts = sample_counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE)
    return [key for key, _ in hot_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    skewed_keys: Collection,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading the rows of ``skewed_keys`` across salt buckets.

    Their lookup rows are replicated to every bucket, so ``skewed_keys`` never changes the result. A row's salt
    depends only on its partition ID, so it is stable across task retries.
    """
    if not skewed_keys:
        return rows.join(lookup, on, how)
    n_buckets = min(shuffle_partition_count(rows), MAX_SALT_BUCKETS)
    is_hot = col(on).isin([key for key in skewed_keys if key is not None])
    row_salt = when(
        is_hot | col(on).isNull(), spark_partition_id() % n_buckets
    ).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, n_buckets - 1).otherwise(0)))
    salt = unused_column_name(rows, "_lane")
    return (
        rows.withColumn(salt, row_salt)
        .join(lookup.withColumn(salt, lookup_salts), [on, salt], how)
        .drop(salt)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a table that was just aggregated by the join key.

    The result stays partitioned by ``on``, so a subsequent aggregation by that key needs no extra shuffle.
    """
    # greatest(x, x) is a no-op that Spark cannot simplify, so it hides the lookup side's existing partitioning.
    return rows.join(lookup.withColumn(on, greatest(on, on)), on, how)


def null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(other_name))
        for name, other_name in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
