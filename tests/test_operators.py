"""Test generic operators and column functions against Python reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from itertools import accumulate, groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from orderloom.functions.money import rounded_ratio
from orderloom.operators import frames, ordered
from orderloom.operators.runs import state_intervals
from orderloom.sources.inputs import create_local_df
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def numbers():
    """Return integers with ties, mixed signs, varied magnitudes and values close enough to share a bucket."""
    rng = Random(5)
    wide_range_values = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(13)
        for _ in range(20)
    ]
    return wide_range_values + [10**9 + rng.randrange(100) for _ in range(400)]


@pytest.mark.parametrize("rule", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_is_exact_and_avoids_double_rounding(spark, rule):
    just_below_half = (Decimal("49999999.99"), 10**10)
    just_above_half = (Decimal("250000000.01"), 10**10)
    cases = [
        (Decimal(cents) / 100, count)
        for cents in range(-30, 31)
        for count in (1, 2, 3, 4, 7)
    ]
    cases += [just_below_half, just_above_half]
    df = create_local_df(
        spark, [*cases, (None, 1), (Decimal(1), 0)], "amount decimal(38,2), n bigint"
    )
    result_df = df.select(
        rounded_ratio(df.amount, df.n, 2, half_even=rule == ROUND_HALF_EVEN)
    )
    expected = [
        (amount / count).quantize(Decimal("0.01"), rule) for amount, count in cases
    ]
    assert collect_rows(result_df) == list(zip([*expected, None, None]))


def test_percentiles_are_exact(spark, numbers):
    groups = {"many": numbers, None: numbers[:2], "one": [7]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percents = [0, 10, 50, 90, 99, 100]
    result_df = ordered.percentiles(
        create_local_df(spark, rows, "name string, value bigint"),
        ["name"],
        "value",
        percents,
    )
    assert_same_rows(
        result_df,
        [
            (name, len(values), *np.percentile(values, percents))
            for name, values in groups.items()
        ],
    )


def test_equal_values_share_a_rank(spark, numbers):
    ranked_df = ordered.with_rank(
        create_local_df(spark, zip(numbers), "value bigint"), "value", "rank"
    )
    assert_same_rows(
        ranked_df,
        [(value, 1 + sum(other > value for other in numbers)) for value in numbers],
    )


def test_running_totals_accumulate_across_buckets(spark, numbers):
    df = create_local_df(spark, enumerate(numbers), "place int, value bigint")
    totals_df = ordered.running_totals(
        df, {"sum": df.value}, [col("place")], floor(col("place") / 50)
    )
    expected = [
        (index, prefix_sum, sum(numbers))
        for index, prefix_sum in enumerate(accumulate(numbers[:-1], initial=0))
    ]
    assert_same_rows(totals_df.drop("value"), expected)


def test_explode_range_crosses_chunk_boundaries(spark):
    limits = [0, 1, 100_000, 200_001]
    exploded_df = frames.explode_range(
        create_local_df(spark, zip(limits), "n bigint"), col("n"), "number"
    )
    stats_df = exploded_df.groupBy("n").agg(F.count("*"), F.sum("number"))
    assert_same_rows(stats_df, [(n, n, n * (n + 1) // 2) for n in limits if n])


def test_state_intervals_merge_across_hour_boundaries(spark):
    rng = Random(9)
    timestamps = [
        None,
        *(
            datetime(2024, 1, 1) + timedelta(minutes=n)
            for n in sorted(rng.sample(range(3000), 400))
        ),
    ]
    states = [
        state
        for _ in timestamps
        for state in [rng.choice(["a", "b", None, "gone"])] * rng.choice([1, 1, 20])
    ]
    events = list(zip(timestamps, states, strict=False))
    runs = [list(run) for _, run in groupby(events, key=lambda event: event[1])]
    intervals = [
        (*run[0], next_run[0][0], len(run))
        for run, next_run in pairwise([*runs, [(None,)]])
        if run[0][1] != "gone"
    ]
    assert Counter(state for _, state, _, _ in intervals).keys() == {"a", "b", None}

    events_df = create_local_df(
        spark,
        [("key", *event) for event in events],
        "id string, seen timestamp_ntz, status string",
    )
    assert_same_rows(
        state_intervals(
            events_df, "id", "seen", ["status"], col("status").eqNullSafe("gone")
        ),
        [
            ("key", number, state, start, end, end is None, n)
            for number, (start, state, end, n) in enumerate(intervals, 1)
        ],
    )
