"""Market basket analysis. A basket is the set of distinct products or categories in an order of any status."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
)

from orderloom.functions.money import ratio
from orderloom.models.sales import categorize_lines
from orderloom.operators.centrality import centrality
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import (
    Baskets,
    EquivalenceClasses,
    frequent_small_basket_pairs,
    frequent_pairs,
)
from orderloom.operators.frames import shuffle_partition_count
from orderloom.operators.joins import lookup_join
from orderloom.sources.inputs import create_local_df
from orderloom.sources.scratch import materialize


def build_product_baskets(items: DataFrame) -> Baskets:
    return Baskets.of(items, "order_id", "product_id")


def compute_pair_affinity(baskets: Baskets, min_shared: int = 3) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_shared`` baskets."""
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return frequent_pairs(baskets, min_shared).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        n_both,
        n_a,
        n_b,
        ratio(n_both, n_a).alias("confidence_a_to_b"),
        ratio(n_both, n_b).alias("confidence_b_to_a"),
        (ratio(n_both, n_a) * baskets.n_baskets / n_b).alias("lift"),
    )


def find_copurchase_groups(
    baskets: Baskets, min_shared: int = 2, min_percent: int = 10
) -> DataFrame:
    """Find the connected components of the co-purchase graph, each identified by its smallest product id.

    Two products have an edge if they share at least ``min_shared`` baskets and ``min_percent`` percent of each
    product's baskets. The percentage threshold prevents a bestseller from connecting the whole catalog.
    """

    def meets_thresholds(count_col: str) -> Column:
        return (col(count_col) >= min_shared) & (
            col(count_col) * 100 >= greatest("n_a", "n_b") * min_percent
        )

    # Edges that qualify on large baskets alone are built between equivalence classes to avoid enumerating every pair.
    pairs = frequent_small_basket_pairs(baskets, min_shared).filter(
        meets_thresholds("n_both") & ~meets_thresholds("n_large")
    )
    edges = materialize(pairs.select("a", "b"))
    endpoints = edges.select(explode(array("a", "b")).alias("item"), lit(1).alias("n"))
    if baskets.large is not None:
        classes = EquivalenceClasses.of(baskets, min_shared)
        class_edges = classes.links.filter(meets_thresholds("n_both"))
        member_degrees = lookup_join(
            classes.members,
            class_edges.groupBy("twin").agg(F.sum("n_partners").alias("n")),
            "twin",
        )
        edges = edges.union(class_edges.select("twin", "other")).union(
            member_degrees.select("item", "twin")
        )
        endpoints = endpoints.union(member_degrees.select("item", "n"))
    degrees = endpoints.groupBy("item").agg(F.sum("n").alias("n_links"))
    components = connected_components(edges, "a", "b").toDF("item", "group_id")
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    connected_items = lookup_join(components, component_sizes, "group_id").join(
        degrees, "item"
    )
    products = (
        baskets.item_counts()
        .join(connected_items, "item", "left")
        .fillna({"group_size": 1, "n_links": 0})
    )
    return products.select(
        col("item").alias("product_id"),
        coalesce("group_id", "item").alias("group_id"),
        "group_size",
        "n_links",
    )


def compute_copurchase_pagerank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and weighted PageRank in the co-purchase graph."""
    return centrality(baskets, iterations, damping).toDF(
        "product_id", "n_neighbours", "score"
    )


def find_frequent_category_itemsets(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction("0.002"),
) -> DataFrame:
    """Find frequent category itemsets of any size with parallel FP-growth.

    Infrequent categories cannot belong to a frequent itemset and are pruned first. This bounds each basket's array
    by the number of frequent categories, regardless of order size.
    """
    order_categories = materialize(
        categorize_lines(items, products).select("order_id", "category").distinct()
    )
    n_baskets = order_categories.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * n_baskets))
    frequent_categories = (
        order_categories.groupBy("category").count().filter(col("count") >= min_count)
    )
    filtered = lookup_join(
        order_categories, frequent_categories, "category", "left_semi"
    )
    baskets = materialize(
        filtered.groupBy("order_id")
        .agg(collect_list("category").alias("items"))
        .select("items")
    )
    n_filtered_baskets = baskets.count()
    if not n_filtered_baskets:
        return create_local_df(
            items.sparkSession,
            [],
            "itemset string, set_size int, n_baskets bigint, support double",
        )
    # FP-growth converts minSupport to a count by rounding up; subtract 0.5 to avoid floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_filtered_baskets,
        numPartitions=shuffle_partition_count(baskets),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items"), "|").alias("itemset"),
        size("items").alias("set_size"),
        col("freq").alias("n_baskets"),
        (col("freq") / n_baskets).alias("support"),
    )
