"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from orderloom.llm import near_duplicates, plain_sql, queries
from orderloom.llm.minhash import SimilarityConfig, ComparisonTile
from orderloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    query_duckdb,
    make_documents_df,
    apply_random_edits,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_values,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def compute_expected_classes(rows, width):
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in doc_words
    ]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingles, members in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        component_id = min(
            {rows[member][0] for member in members} - {None}, default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


@pytest.mark.parametrize(("width", "block_shingles"), [(5, 400_000), (4, 3000)])
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, width, block_shingles
):
    original = generate_text("original", 150)
    chain_words = generate_text("drifting", 400).split()
    shared = generate_text("shared", 70)
    texts = [apply_random_edits(original, n, n % 8) for n in range(120)]
    texts += [
        apply_random_edits(apply_random_edits(original, 7, 7), f"second hand {n}", 2)
        for n in range(5)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{shared} {generate_text(n, 5 + n)}" for n in range(30)]
    texts += [
        generate_text("edge", n_shingles + width - 1) for n_shingles in (40, 50, 63)
    ]
    texts += ["Two words", "two\tWORDS ", "two words more", "É", "é"]
    rows = [*enumerate(reversed(texts)), (None, original), *make_edge_case_rows()]
    result = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)),
        SimilarityConfig(width),
        block_shingles,
    )
    assert collect_values(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == in_order(compute_expected_classes(rows, width))


@pytest.mark.parametrize(
    "texts",
    [
        [f"{generate_text('passage', 70)} {generate_text(n, 40)}" for n in range(300)],
        [
            f"{generate_text('template', 100)} {n} {generate_text(n, 14)}"
            for n in range(300)
        ],
    ],
    ids=["shared passage", "just too different"],
)
def test_skips_cross_block_comparisons_when_overlap_cannot_reach_threshold(
    spark, texts
):
    docs = make_documents_df(spark, enumerate(texts))
    original_compare = near_duplicates._compare
    assignment_counts = []

    def compare_spy(assignments, similarity):
        assignment_counts.append(assignments.count())
        return original_compare(assignments, similarity)

    with patch.object(near_duplicates, "_compare", compare_spy):
        assert (
            cluster_near_duplicates(docs, block_shingles=3000).filter("kept").count()
            == 300
        )
    assert assignment_counts[0] > 200 and assignment_counts[1] == 0


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    similarity = SimilarityConfig(1)
    original = generate_text("original", 90).encode()
    similar = [
        apply_random_edits(original.decode(), n, 10).encode() for n in range(300)
    ]
    dissimilar = [
        apply_random_edits(original.decode(), -n, 35).encode() for n in range(300)
    ]
    texts = [original, *similar, *dissimilar]
    tile = ComparisonTile(
        similarity,
        range(len(texts)),
        [similarity.sketch(text)[1] for text in texts],
        texts,
    )
    assert sorted(tile.survivors(0, np.arange(1, len(texts)))) == list(range(1, 301))


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-5])
def test_pair_is_pruned_exactly_when_posterior_is_below_miss_probability(
    miss_probability,
):
    grid = (np.arange(100_000) + 0.5) / 100_000

    def compute_posterior(n_matches, n_compared):
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for n_compared, min_matches in SimilarityConfig(
        miss_probability=miss_probability
    ).least_matches.items():
        assert (
            compute_posterior(min_matches - 1, n_compared)
            < miss_probability
            <= compute_posterior(min_matches, n_compared)
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 200)
    other_text = generate_text("other", 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1), "fr"),
        (3, apply_random_edits(text, 1, 1), "de"),
        (None, text),
        (None, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            make_documents_df(spark, [*rows, (7, None), (8, None), (9, " ")])
        )
    )
    assert collect_values(deduplicated_df, "doc_id", "lang") == in_order(
        [(3, "de"), (None, None), (7, None), (8, None), (9, None)]
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    expected = query_duckdb(
        plain_sql.NEAR_DUPLICATES,
        documents=queries.read_table(spark, sample, "documents"),
    )
    assert_same_rows(queries.near_duplicates(spark, sample), expected)
