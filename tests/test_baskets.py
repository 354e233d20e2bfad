"""Tests for market basket analyses, checked against brute force across small/large basket size thresholds."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from orderloom.analytics import baskets as analyses
from orderloom.analytics import queries
from orderloom.ml.recommendations import PERSON, recommend
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import Baskets, frequent_pairs
from orderloom.sources.inputs import create_local_df
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def load_baskets(data_dir):
    query = "SELECT list(DISTINCT product_id) FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY order_id"
    return [basket for (basket,) in fetch_sql_rows(data_dir, query)]


def count_items_and_pairs(baskets):
    item_counts = Counter(item for basket in baskets for item in basket)
    return item_counts, Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def compute_expected_ranks(baskets, iterations):
    graph = defaultdict(dict)
    for (a, b), weight in count_items_and_pairs(baskets)[1].items():
        graph[a][b] = graph[b][a] = weight
    scores = {item: 1 / len(graph) for item in graph}
    for _ in range(iterations):
        contributions = {
            item: scores[item] / sum(graph[item].values()) for item in graph
        }
        incoming = {
            item: sum(
                contributions[neighbour] * weight
                for neighbour, weight in graph[item].items()
            )
            for item in graph
        }
        scores = {item: 0.15 / len(graph) + 0.85 * incoming[item] for item in graph}
    return [(item, len(graph[item]), scores[item]) for item in graph]


def compute_expected_components(baskets):
    item_counts, pair_counts = count_items_and_pairs(baskets)
    components, degrees = {item: {item} for item in item_counts}, Counter()
    for (a, b), pair_count in pair_counts.items():
        if pair_count >= 2 and pair_count * 10 >= max(item_counts[a], item_counts[b]):
            degrees.update([a, b])
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (item, min(component), len(component), degrees[item])
        for item, component in components.items()
    ]


def test_product_groups(spark, data_dir):
    assert_same_rows(
        queries.product_copurchase_groups(spark, data_dir),
        compute_expected_components(load_baskets(data_dir)),
    )


def test_product_ranks(spark, data_dir):
    assert_same_rows(
        queries.product_copurchase_rank(spark, data_dir),
        compute_expected_ranks(load_baskets(data_dir), 20),
    )


@pytest.mark.parametrize("small_size", [0, 4, 20])
def test_large_baskets_are_counted_exactly(spark, small_size):
    rng = Random(small_size)
    sizes = [1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 6, 8, 9, 12, 20, 25, 38]
    basket_items = [
        [f"p{item}" for item in rng.sample(range(size + 15), size)] for size in sizes
    ]
    rows = [
        (f"o{i}", item)
        for i, basket in enumerate(basket_items)
        for item in [*basket, basket[0], None]
    ]
    baskets = Baskets.of(
        create_local_df(spark, rows, "cart string, product string"),
        "cart",
        "product",
        small_size,
    )

    item_counts, pair_counts = count_items_and_pairs(basket_items)
    for min_support in (2, 3):
        expected = [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_support
        ]
        assert_same_rows(frequent_pairs(baskets, min_support), expected)
    assert_same_rows(
        analyses.compute_copurchase_pagerank(baskets, iterations=2),
        compute_expected_ranks(basket_items, 2),
    )
    assert_same_rows(
        analyses.find_copurchase_groups(baskets),
        compute_expected_components(basket_items),
    )


def test_recommendations_are_independent_of_basket_size_threshold(spark):
    rng = Random(1)
    basket_items = [
        range(30),
        range(30),
        range(20, 45),
        range(25, 45),
        *(rng.sample(range(50), 3) for _ in range(60)),
    ]
    rows = [
        (f"u{i % 40}", f"o{i}", f"p{item}")
        for i, basket in enumerate(basket_items)
        for item in basket
    ]
    purchases = create_local_df(
        spark, rows, f"{PERSON} string, order_id string, product_id string"
    )
    assert_same_rows(
        recommend(purchases, small_size=5), collect_rows(recommend(purchases))
    )


def test_repeated_bulk_order_avoids_pair_explosion(spark):
    n_items = 100_000
    bulk_df = spark.range(2 * n_items).selectExpr(
        "'reseller'", "-1 - id % 2", "format_string('p%06d', id div 2)"
    )
    single_item_df = spark.range(3).selectExpr(
        "concat('buyer', id)", "id", "format_string('p%06d', id)"
    )
    purchases = bulk_df.union(single_item_df).toDF(PERSON, "order_id", "product_id")
    groups = analyses.find_copurchase_groups(analyses.build_product_baskets(purchases))
    assert_same_rows(
        groups.groupBy(groups.columns[1:]).count(),
        [("p000000", n_items, n_items - 1, n_items)],
    )
    unpurchased = {
        buyer: [item for item in range(6) if item != buyer] for buyer in range(3)
    }
    expected = [
        (f"buyer{n}", rank, f"p{item:06}")
        for n in unpurchased
        for rank, item in enumerate(unpurchased[n], 1)
    ]
    assert_same_rows(recommend(purchases), expected)


def test_very_large_basket_avoids_pair_explosion(spark):
    n_items = 100_000
    bulk_df = spark.range(n_items).selectExpr("-1L AS cart", "id AS product")
    small_baskets_df = spark.range(4).selectExpr(
        "id div 2 AS cart", "id % 2 AS product"
    )
    baskets = Baskets.of(bulk_df.union(small_baskets_df), "cart", "product")
    assert_same_rows(frequent_pairs(baskets, 3), [(0, 1, 3, 3, 3)])
    ranks = analyses.compute_copurchase_pagerank(baskets, iterations=1)
    assert_same_rows(ranks.groupBy("n_neighbours").sum("score"), [(n_items - 1, 1.0)])


def test_connected_components_handles_long_chains_and_keeps_only_last_checkpoint(
    spark, tmp_path
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    nodes = Random(3).sample(range(300), 300)
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = create_local_df(
        spark, [edge for chain in chains for edge in pairwise(chain)], "a int, b int"
    )
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert_same_rows(connected_components(edges, "a", "b"), expected)
    assert len(list(tmp_path.iterdir())) == 1
