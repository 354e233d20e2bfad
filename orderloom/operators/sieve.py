"""Bloom filter prefiltering that keeps non-matching rows out of a join's shuffle.

Spark broadcasts a small set of keys automatically, but above the broadcast threshold it shuffles the whole table they
are joined to. A Bloom filter of the keys has a bounded size, so it can always be broadcast. It has no false negatives.
False positives become more frequent as it fills up, and the exact join that follows removes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderloom.operators.frames import unused_column_name
from orderloom.operators.joins import is_large

# Number of 64-bit words in the Bloom filter. Each key sets three bits in one word.
_N_WORDS = 2**20


def split_by_possible_match(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Matching is null-safe. A table too small to be worth filtering is returned whole as the first result.
    """
    if not is_large(df, on[0]):
        return df, df.limit(0)
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(_N_WORDS))
    shifts = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts),
    )

    index_col = unused_column_name(df, "_number")
    word_col = unused_column_name(df, "_word")
    # Cast the keys first, because equal values only have equal hashes if their types match.
    cast_keys = keys.select(
        *(col(name).try_cast(df.schema[name].dataType).alias(name) for name in on)
    )
    bloom_filter = broadcast(
        cast_keys.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(word_col))
    )
    might_match = (word_index == col(index_col)) & (
        col(word_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def possible_matches(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return all rows whose key is in ``keys``, possibly with false positives."""
    return split_by_possible_match(df, keys, [on])[0]
