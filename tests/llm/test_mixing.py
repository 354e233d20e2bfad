"""Tests for source mixing: water-filling targets against iterative redistribution, and sampling."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from orderloom.llm import queries
from orderloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from orderloom.sources.inputs import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    collect_values,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def compute_expected_targets(sizes, weights, budget_share, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    budget, caps = budget_share * sum(sizes.values()), {
        source: max_epochs * sizes[source] for source in sizes
    }
    while True:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: caps[source]
            for source in uncapped
            if targets[source] > caps[source]
        }
        if not capped:
            return targets
        targets, uncapped, budget = (
            targets | capped,
            uncapped - capped.keys(),
            budget - sum(capped.values()),
        )


@pytest.mark.parametrize(
    ("budget_share", "max_epochs"), [(1.5, 2), (0.02, 2.5), (9, 3)]
)
def test_targets_match_reference_and_sampled_sizes_are_within_tolerance(
    spark, budget_share, max_epochs
):
    rng = Random(5)
    rows = [
        (n, "word " * rng.randint(1, 40), None, f"s{int(rng.expovariate(0.3))}")
        for n in range(800)
    ]
    rows += [*make_edge_case_rows(), (999, "", None, "wordless")]
    weights = {f"s{n}": rng.choice([0.1, 1, 7]) for n in range(2, 40)}
    weights |= {"s1": 0, None: 2, "wordless": 5, "absent": 9}
    docs = with_clashing_columns(make_documents_df(spark, rows))
    by_source = defaultdict(list)
    for record in collect_records(
        plan_mix(docs, make_weights_df(spark, weights), budget_share, max_epochs)
    ):
        assert record["size"] == len((record["text"] or "").encode().split())
        by_source[record["source"]].append(record)

    assert sum(map(len, by_source.values())) == len(rows)
    sizes = {
        source: sum(record["size"] for record in records)
        for source, records in by_source.items()
    }
    for source, target in compute_expected_targets(
        sizes, weights, budget_share, max_epochs
    ).items():
        records = by_source[source]
        assert (
            abs(sum(row["taken"] for row in records) - target)
            <= max(row["size"] for row in records) / 2 + 1e-6
        )
        for row in records:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"]
            assert (
                abs(row["copies"] - target / sizes[source]) < 1
                if row["size"]
                else row["copies"] == 0
            )


def test_mix_upsamples_rows_and_is_deterministic_per_seed(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(n, "one two", None, "only") for n in range(100)])
    )

    def collect_mix(df, seed):
        mix = mix_sources(
            df, make_weights_df(spark, {"only": 1}), budget_share=1.3, seed=seed
        )
        return collect_values(mix, "doc_id", "epoch")

    baseline = collect_mix(docs, 1)
    assert Counter(epoch for _, epoch in baseline) == {1: 100, 2: 30}
    assert collect_mix(docs.repartition(7), 1) == baseline != collect_mix(docs, 2)


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    sources = ["", "B", "a10", "a2", "￮", "😀", None]
    docs = make_documents_df(
        spark, [(1, "text", None, source) for source in sources[::-1] * 2]
    )
    assert_same_rows(
        assign_cyclic_weights(docs, (5, 2, 1)),
        zip(sources, [5, 2, 1, 5, 2, 1, 5], strict=True),
    )


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []


def test_query_meets_budget_without_python_udfs(spark, sample, capsys):
    mix = queries.source_mix(spark, sample)
    mix.explain()
    assert not {"Python", "Arrow", "Pandas"} & set(
        capsys.readouterr().out.replace("Eval", " ").split()
    )
    [(total_size, sampled_size, max_copies)] = collect_rows(
        mix.selectExpr("sum(size)", "sum(taken)", "max(taken / size)")
    )
    assert sampled_size == pytest.approx(1.5 * total_size, rel=0.01) and max_copies == 2
