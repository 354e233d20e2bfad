"""Traverse the longest common prefix (LCP) interval tree of a corpus, a few levels per pass.

A *branch* is the set of suffixes that share their first ``depth`` bytes. Each pass reads more bytes of every suffix,
sorts the branch by them and scans its LCP intervals. Suffixes that remain tied form a branch in the next pass. A branch
whose suffixes all have the same preceding byte contains no maximal repeat and is pruned, so a repeated passage is only
tracked from its start.

Each suffix is encoded relative to a *pivot* suffix from its branch, as the common prefix length and the *tail* that
follows. In large branches the tail is one byte, which bounds the distinct encodings a task scans regardless of the
number of suffixes. As in quicksort, a random pivot splits such a branch in a logarithmic number of passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    floor,
    format_string,
    greatest,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from orderloom.llm.runtime import Steps, map_rows, row_udf
from orderloom.llm.suffix_array import DIVERSE, common_prefix, diverse_intervals
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join

# Maximum lookahead per pass, as a multiple of the branch's current depth.
_GROWTH_FACTOR = 7
# Per-pass byte budget, divided among a branch's suffixes. The per-suffix budget is at least _MIN_PARTITION_SIZE.
_BRANCH_BYTES = 2**22
_MIN_PARTITION_SIZE = 2**12
_READ_BATCH_SIZE = 64
_SUFFIX_SCHEMA = "key binary, copies long, start long, branch binary, depth long, reach long, size long, before int"


class _Leaf(NamedTuple):
    """Suffixes in a branch with the same encoding. ``ends`` is true if the encoding reaches the end of their texts."""

    branch: bytes
    shared: int
    tail: bytes
    ends: bool
    leaf: bytes
    copies: int
    before: int


def find_maximal_repeats(
    steps: Steps, starts: DataFrame, texts: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return every occurrence (key, group_id, start, end) of the maximal repeats in the given branches.

    ``starts`` (key, start, branch, depth) lists all suffixes of those branches, and ``texts`` (key, bytes, copies) has
    one row per distinct text. Branches with more than ``skew_threshold`` suffixes use one-byte tails.
    """
    initial = starts.withColumns({"reach": lit(0), "size": lit(0)})
    suffixes = steps.store(
        _filter_active_suffixes(
            steps.store(_fetch_lookahead(initial, texts).drop("ahead", "reach", "size"))
        )
    )
    occurrence_dfs = []
    while True:
        lookahead_df = steps.store(_fetch_lookahead(suffixes, texts))
        encoded = steps.store(_encode_suffixes(lookahead_df, skew_threshold))
        steps.release(lookahead_df)
        steps.release(suffixes)
        occurrence_dfs.append(steps.store(_find_occurrences(encoded)))
        depth = (col("shared") + F.length("tail")).alias("depth")
        tied = encoded.filter("not ends").select(
            "key", "copies", "start", "before", col("leaf").alias("branch"), depth
        )
        suffixes = steps.store(_filter_active_suffixes(tied))
        steps.release(encoded)
        if suffixes.isEmpty():
            return union_all(occurrence_dfs)


def _common_preceding_byte() -> Column:
    return when(F.min("before") == F.max("before"), F.min("before")).otherwise(DIVERSE)


def _filter_active_suffixes(suffixes: DataFrame) -> DataFrame:
    """Keep suffixes in branches with a maximal repeat, adding the branch ``size`` and next lookahead (``reach``)."""
    has_repeat = (F.sum("copies") > 1) & (_common_preceding_byte() == DIVERSE)
    branches = (
        suffixes.groupBy("branch")
        .agg(when(has_repeat, count("*")).alias("size"))
        .dropna()
    )
    byte_budget = greatest(floor(_BRANCH_BYTES / col("size")), lit(_MIN_PARTITION_SIZE))
    return lookup_join(suffixes, branches, "branch").withColumn(
        "reach", least(_GROWTH_FACTOR * col("depth"), byte_budget)
    )


def _fetch_lookahead(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each suffix's preceding byte (``before``) and the ``reach`` bytes after its depth (``ahead``).

    Requests are grouped by key so that each text is transferred only once.
    """
    request = struct("start", "branch", "depth", "reach", "size")
    requests = suffixes.groupBy("key").agg(collect_list(request).alias("requests"))
    sources = texts.join(requests, "key").select("key", "copies", "bytes", "requests")
    return map_rows(
        sources, _slice_lookahead, f"{_SUFFIX_SCHEMA}, ahead binary", _READ_BATCH_SIZE
    )


def _slice_lookahead(sources: Iterator[tuple]) -> Iterator[tuple]:
    for key, copies, text, requests in sources:
        for start, branch, depth, lookahead, size in map(dict.values, requests):
            prev_byte = text[start - 1] if start else DIVERSE
            yield key, copies, start, branch, depth, lookahead, size, prev_byte, text[
                start + depth : start + depth + lookahead
            ]


def _encode_suffixes(lookahead_df: DataFrame, skew_threshold: int) -> DataFrame:
    """Encode suffixes against their pivot. ``shared`` counts from the suffix start; ``leaf`` hashes the encoding."""
    pivot_order = struct(xxhash64("branch", "key", "start"), "key", "start")
    pivots = lookahead_df.groupBy("branch").agg(
        min_by("ahead", pivot_order).alias("pivot")
    )
    lcp_df = lookup_join(lookahead_df, pivots, "branch").withColumn(
        "n", row_udf(common_prefix, "int")("ahead", "pivot")
    )
    tail_bytes = (
        when(col("size") > skew_threshold, 1).otherwise(col("reach")).cast("int")
    )
    lcp_length = col("depth") + col("n")
    tail = col("ahead").substr(col("n") + 1, tail_bytes)
    encoding_cols = {
        "shared": lcp_length,
        "tail": tail,
        "ends": (F.length("ahead") < col("reach")) & (F.length(tail) < tail_bytes),
        "leaf": unhex(
            sha2(
                concat("branch", format_string("%d:", lcp_length).cast("binary"), tail),
                256,
            )
        ),
    }
    return lcp_df.withColumns(encoding_cols).select("key", "start", *_Leaf._fields)


def _find_occurrences(encoded: DataFrame) -> DataFrame:
    leaves = encoded.groupBy("branch", "shared", "tail", "ends", "leaf").agg(
        F.sum("copies"), _common_preceding_byte()
    )
    sorted_leaves = leaves.repartition("branch").sortWithinPartitions(
        "branch", "shared", "tail"
    )
    groups = map_rows(
        sorted_leaves, _scan_leaves, "leaf binary, group_id string, length long"
    )
    return encoded.join(groups, "leaf").selectExpr(
        "key", "group_id", "start", "start + length AS end"
    )


def _scan_leaves(leaves: Iterator[tuple]) -> Iterator[tuple]:
    for _, branch in groupby(map(_Leaf._make, leaves), attrgetter("branch")):
        # Suffixes that are identical to the end of their texts are themselves a repeat, so list their leaf twice.
        entries = [
            leaf
            for leaf in branch
            for _ in range(min(leaf.copies, 2) if leaf.ends else 1)
        ]
        lcp_lengths = (
            left.shared
            + (
                common_prefix(left.tail, right.tail)
                if left.shared == right.shared
                else 0
            )
            for left, right in pairwise(entries)
        )
        for length, interval in diverse_intervals(
            lcp_lengths, (leaf.before for leaf in entries)
        ):
            group_id = xxh3_128_hexdigest(entries[interval.start].leaf, seed=length)
            yield from (
                (leaf_id, group_id, length)
                for leaf_id in {entry.leaf for entry in entries[interval]}
            )
