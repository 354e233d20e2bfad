"""Exact item co-occurrence for baskets of any size, without enumerating every pair in a large basket.

A basket of n items has about n * n / 2 pairs, so one very large basket would dominate the cost. Baskets are
therefore split by size. Small baskets are exploded into pairs, at a bounded cost per row. Large baskets stay as
(basket, item) rows, and each operator has its own exact method for them:

* ``frequent_pairs`` looks up candidate pairs in the large baskets;
* ``EquivalenceClasses`` pairs classes of interchangeable items instead of single items, for repeated bulk orders;
* ``partner_counts`` sums the sizes of groups of items that are in the same large baskets;
* ``centrality`` propagates scores from items to a basket and back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize

SMALL_BASKET_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Distinct (basket, item) rows, split by basket size. Large-basket rows also include the basket's ``size``."""

    small: DataFrame
    large: DataFrame | None
    n_baskets: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket: str,
        item: str,
        max_small_size: int = SMALL_BASKET_SIZE,
    ) -> Baskets:
        """Deduplicate rows, drop nulls and split by basket size. ``max_small_size`` only affects performance."""
        members = materialize(
            df.select(col(basket).alias("basket"), col(item).alias("item"))
            .dropna()
            .distinct()
        )
        sizes = members.groupBy("basket").agg(count("*").alias("size"))
        is_large = col("size") > max_small_size
        n_baskets, n_large = sizes.agg(count("*"), count_if(is_large)).first()
        if not n_large:
            return cls(members, None, n_baskets)
        large = materialize(sizes.filter(is_large))
        return cls(
            members.join(large, "basket", "left_anti"),
            materialize(members.join(large, "basket")),
            n_baskets,
        )

    def item_counts(self) -> DataFrame:
        """Count the baskets that contain each ``item``, as ``n_baskets``."""
        members = (
            self.small if self.large is None else union_all([self.small, self.large])
        )
        return members.groupBy("item").agg(count("*").alias("n_baskets"))


@dataclass(frozen=True)
class EquivalenceClasses:
    """Classes of items that are in the same large baskets and have the same total basket count.

    ``members`` maps each large-basket ``item`` to ``twin``, the smallest item in its class, which represents it.
    ``links`` has a directed edge from class ``twin`` to class ``other`` (possibly the same class) when their items
    share ``n_both`` large baskets. Each edge also has both classes' basket counts, ``n_a`` and ``n_b``, and
    ``n_partners``, the number of partners each item has in the other class.
    """

    members: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, baskets: Baskets, min_support: int) -> EquivalenceClasses:
        fingerprints = baskets.large.groupBy("item").agg(
            _basket_set_fingerprint().alias("cell"), count("*").alias("n_large")
        )
        items = fingerprints.filter(col("n_large") >= min_support).join(
            baskets.item_counts(), "item"
        )
        items = materialize(
            items.withColumn("kind", concat_ws(" ", "cell", "n_baskets"))
        )
        classes = materialize(
            items.groupBy("kind", "n_large", "n_baskets").agg(
                F.min("item").alias("twin"), count("*").alias("n")
            )
        )
        representatives = baskets.large.join(
            classes, col("item") == col("twin"), "left_semi"
        )
        class_edges = to_directed_edges(
            frequent_pairs(Baskets.of(representatives, "basket", "item"), min_support)
        )
        self_loops = classes.filter("n > 1").select("twin", "twin", "n_large")
        edges = (
            class_edges.union(self_loops)
            .toDF("twin", "other", "n_both")
            .join(classes.select("twin", "n_baskets").toDF("twin", "n_a"), "twin")
            .join(
                classes.select("twin", "n_baskets", "n").toDF("other", "n_b", "n"),
                "other",
            )
            .withColumn(
                "n_partners", col("n") - (col("twin") == col("other")).cast("long")
            )
        )
        return cls(
            items.join(classes, "kind").select("item", "twin"),
            materialize(edges.drop("n")),
        )


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return pairs ``a`` < ``b`` in ``n_both`` >= ``min_support`` baskets, with item counts ``n_a`` and ``n_b``."""
    extra_candidates = (
        []
        if baskets.large is None
        else [_large_basket_candidates(baskets.large, min_support)]
    )
    return frequent_small_basket_pairs(baskets, min_support, *extra_candidates).drop(
        "n_large"
    )


def frequent_small_basket_pairs(
    baskets: Baskets, min_support: int, *extra_candidates: DataFrame
) -> DataFrame:
    """Return frequent pairs from small baskets or ``extra_candidates``. ``n_large`` counts shared large baskets."""
    item_counts = materialize(
        baskets.item_counts().filter(col("n_baskets") >= min_support)
    )
    pairs = small_basket_pairs(
        baskets.small.join(item_counts, "item", "left_semi")
    ).withColumn("n_large", lit(0))
    if baskets.large is not None:
        sums = [F.sum(name).alias(name) for name in ("n_both", "n_large")]
        candidates = materialize(
            union_all([pairs, *extra_candidates]).groupBy("a", "b").agg(*sums)
        )
        large_pairs = _shared_large_baskets(candidates, baskets.large).selectExpr(
            "*", "1 AS n_both", "1 AS n_large"
        )
        pairs = union_all([candidates, large_pairs]).groupBy("a", "b").agg(*sums)
    return (
        pairs.filter(col("n_both") >= min_support)
        .join(item_counts.toDF("a", "n_a"), "a")
        .join(item_counts.toDF("b", "n_b"), "b")
        .select("a", "b", "n_both", "n_a", "n_b", "n_large")
    )


def partner_counts(pairs: DataFrame, large_df: DataFrame | None) -> DataFrame:
    """Count the distinct items that co-occur with each item, given the ``pairs`` from the small baskets."""
    if large_df is None:
        return (
            to_directed_edges(pairs).groupBy("item").agg(count("*").alias("n_partners"))
        )
    small_only = pairs.join(
        _shared_large_baskets(pairs, large_df).distinct(), ["a", "b"], "left_anti"
    )
    counts = union_all(
        [
            to_directed_edges(small_only).withColumn("n", lit(1)),
            _large_basket_partner_counts(large_df),
        ]
    )
    return counts.groupBy("item").agg(F.sum("n").alias("n_partners"))


def small_basket_pairs(small_df: DataFrame) -> DataFrame:
    """Count the small baskets shared by each pair ``a`` < ``b``. Input baskets must be of bounded size."""
    return (
        small_df.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "a"))
        .select(
            "a", explode(F.slice("items", col("place") + 2, size("items"))).alias("b")
        )
        .groupBy("a", "b")
        .agg(count("*").alias("n_both"))
    )


def to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two edges from ``item`` to ``partner``, with the shared basket count as ``weight``."""
    edges = array(
        *(
            struct(col(src).alias("item"), col(dst).alias("partner"))
            for src, dst in ("ab", "ba")
        )
    )
    return pairs.select(inline(edges), col("n_both").alias("weight"))


def _shared_large_baskets(pairs: DataFrame, large_df: DataFrame) -> DataFrame:
    """Return each pair (a, b) once for every large basket that contains both items.

    Joins on the less frequent item first, so a popular item's baskets are not scanned once per partner.
    """
    item_counts = large_df.groupBy("item").agg(count("*"))
    with_counts = lookup_join(pairs.select("a", "b"), item_counts.toDF("a", "n_a"), "a")
    with_counts = lookup_join(with_counts, item_counts.toDF("b", "n_b"), "b")
    a_is_rarer = col("n_a") <= col("n_b")
    members = large_df.select("basket", "item")
    return (
        with_counts.withColumn("rarer", when(a_is_rarer, col("a")).otherwise(col("b")))
        .withColumn("other", when(a_is_rarer, col("b")).otherwise(col("a")))
        .join(members.toDF("basket", "rarer"), "rarer")
        .join(members.toDF("basket", "other"), ["basket", "other"], "left_semi")
        .select("a", "b")
    )


def _large_basket_candidates(large_df: DataFrame, min_support: int) -> DataFrame:
    """Use prefix filtering to find candidate pairs that might share ``min_support`` large baskets.

    A qualifying pair still shares a basket after each item's ``min_support - 1`` largest baskets are dropped. So
    items in fewer large baskets are never paired, and no pairs are generated from the very largest baskets.
    """
    prefix = materialize(_drop_largest_baskets(large_df, "item", min_support - 1))
    pairs = _salted_basket_join(
        prefix.withColumnRenamed("item", "a"),
        prefix.withColumnRenamed("item", "b"),
        "b",
    )
    return pairs.filter(col("a") < col("b")).select("a", "b")


def _large_basket_partner_counts(large_df: DataFrame) -> DataFrame:
    """Return each item with the number ``n`` of other items it shares a large basket with.

    Items in exactly the same large baskets are counted as one group (``cell``). A group's partners are the items
    of its largest basket, whose size is known, plus the co-occurring groups that are not in that basket.
    """
    item_groups = materialize(
        large_df.groupBy("item").agg(_basket_set_fingerprint().alias("cell"))
    )
    groups = materialize(
        large_df.join(item_groups, "item")
        .groupBy("basket", "size", "cell")
        .agg(count("*").alias("n"))
    )
    largest = (
        groups.groupBy("cell")
        .agg(F.max(struct("size", "basket")).alias("home"))
        .select("cell", "home.*")
    )
    partners = groups.withColumnRenamed("cell", "other")
    pairs = _salted_basket_join(
        _drop_largest_baskets(groups, "cell", 1).drop("n"), partners, "other"
    ).select("cell", "other", "n")
    outside_largest = (
        pairs.distinct()
        .join(largest, "cell")
        .join(partners, ["basket", "other"], "left_anti")
    )
    counts = union_all(
        [
            largest.select("cell", (col("size") - 1).alias("n")),
            outside_largest.select("cell", "n"),
        ]
    )
    return lookup_join(
        item_groups, counts.groupBy("cell").agg(F.sum("n").alias("n")), "cell"
    ).select("item", "n")


def _basket_set_fingerprint() -> Column:
    """Fingerprint an item's set of baskets with two independent hash sums, without collecting it into one row."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), "basket").cast("decimal(20,0)")) for seed in (1, 2)
    )
    return struct(*hash_sums).cast("string")


def _drop_largest_baskets(
    members: DataFrame, member_col: str, n_baskets: int
) -> DataFrame:
    """Drop each member's ``n_baskets`` largest baskets. Spark applies the window's top-N limit before the shuffle."""
    size_rank = row_number().over(
        Window.partitionBy(member_col).orderBy(desc("size"), desc("basket"))
    )
    largest = members.select("basket", member_col, size_rank.alias("place")).filter(
        col("place") <= n_baskets
    )
    return members.join(largest, ["basket", member_col], "left_anti")


def _salted_basket_join(
    left_df: DataFrame, right_df: DataFrame, hash_col: str
) -> DataFrame:
    """Join on basket, salting the right side into buckets of bounded size and replicating the left side to each."""
    n_buckets = ceil(col("size") / SMALL_BASKET_SIZE)
    replicated = left_df.withColumn(
        "lane", explode(sequence(lit(0), n_buckets - 1))
    ).drop("size")
    salted = right_df.withColumn("lane", pmod(xxhash64(hash_col), n_buckets)).drop(
        "size"
    )
    return replicated.join(salted, ["basket", "lane"])
