"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# A sketch has 2 ** 14 registers: at most 16 KB, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values, hashing them first so empty strings are not skipped."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge a group of sketches and return the estimated distinct count, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketches))
