"""Product recommendations based on item co-occurrence, with bestsellers as a fallback.

Each product has a ranked list of co-purchased products, and a global bestseller list applies to every customer.
A candidate's score is its maximum across the lists that apply to the customer. This avoids scoring customers against
the full catalog: each list is read only deep enough to yield the top N products the customer has not purchased,
since lower-ranked entries cannot outscore those. Products that appear in the same large baskets form an equivalence
class and share one list for the other products in those baskets, so their pairs are never enumerated.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.cooccurrence import (
    SMALL_BASKET_SIZE,
    Baskets,
    EquivalenceClasses,
    frequent_small_basket_pairs,
)
from orderloom.operators.frames import explode_range, shuffle_partition_count, union_all
from orderloom.operators.joins import hot_keys, lookup_join
from orderloom.operators.ordered import running_totals, with_range_block
from orderloom.sources.scratch import materialize

PERSON = "customer_unique_id"

# Smoothing term added to the confidence denominator so that rare products do not produce inflated scores.
PRIOR_BASKETS = 5
MIN_SHARED_BASKETS = 2
# Lists are joined in pages of this many entries. Most customers need only the first page.
_PAGE_LENGTH = 10
# Target number of list entries per task. Tasks are sized explicitly because Spark does not anticipate the join fan-out.
_ENTRIES_PER_TASK = 500_000
# Ranking uses one salt bucket per this many products a customer has purchased, which mitigates skew from resellers.
_OWNED_PER_SALT = 64


def recommend(
    purchases: DataFrame, n_products: int = 5, small_size: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each customer's top ``n_products`` unpurchased products, given (customer, order, product) rows."""
    order_products = materialize(purchases.select(PERSON, "order_id", "product_id"))
    customer_products = materialize(
        order_products.select(PERSON, "product_id").distinct()
    )
    baskets = Baskets.of(order_products, "order_id", "product_id", small_size)
    entries = _product_lists(baskets)
    customer_lists = customer_products.select(
        PERSON, _list_key("product", "product_id")
    )
    if baskets.large is not None:
        classes = EquivalenceClasses.of(baskets, MIN_SHARED_BASKETS)
        class_entries = classes.links.join(
            classes.members.toDF("product_id", "other"), "other"
        )
        entries = union_all(
            [
                entries,
                class_entries.select(
                    _list_key("twins", "twin"), "product_id", _confidence("n_a")
                ),
            ]
        )
        customer_classes = customer_products.join(
            classes.members.toDF("product_id", "twin"), "product_id"
        )
        customer_lists = customer_lists.union(
            customer_classes.select(PERSON, _list_key("twins", "twin")).distinct()
        )
    ranked_lists = materialize(_rank_list_entries(entries))
    owned_counts = materialize(
        customer_products.groupBy(PERSON).agg(count("*").alias("n_owned"))
    )
    pages = materialize(
        _pages_to_read(ranked_lists, customer_lists, owned_counts, n_products)
    )
    n_partitions = max(
        shuffle_partition_count(pages),
        ceil(pages.count() * _PAGE_LENGTH / _ENTRIES_PER_TASK),
    )
    excluded = lookup_join(customer_products, owned_counts, PERSON).withColumn(
        "is_owned", lit(True)
    )
    candidates = (
        union_all([_join_page_entries(pages, ranked_lists, n_partitions), excluded])
        .withColumn(
            "share",
            pmod(xxhash64("product_id"), F.ceil(col("n_owned") / _OWNED_PER_SALT)),
        )
        .repartition(n_partitions, PERSON, "share")
        .groupBy(PERSON, "share", "product_id")
        .agg(F.max("score").alias("score"), count("is_owned").alias("n_owned"))
        .filter(col("n_owned") == 0)
    )
    top_per_salt = _top_n_per_group(candidates, n_products, PERSON, "share")
    return _top_n_per_group(top_per_salt, n_products, PERSON).select(
        PERSON, "recommendation_rank", "product_id"
    )


def _top_n_per_group(
    candidates: DataFrame, n_products: int, *group_cols: str
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("score"), "product_id")
    )
    return candidates.withColumn("recommendation_rank", rank).filter(
        col("recommendation_rank") <= n_products
    )


def _list_key(kind: str, id_col: str) -> Column:
    return concat_ws(" ", lit(kind), id_col).alias("source")


def _confidence(source_count_col: str) -> Column:
    return (col("n_both") / (col(source_count_col) + PRIOR_BASKETS)).alias("score")


def _product_lists(baskets: Baskets) -> DataFrame:
    """Return the entries of each product's co-purchase list, plus the bestsellers with a null ``source``.

    ``score`` is the smoothed confidence P(product | source), or the product's support when ``source`` is null.
    """

    def build_rule(antecedent: str, consequent: str) -> Column:
        return struct(
            _list_key("product", antecedent),
            col(consequent).alias("product_id"),
            _confidence(f"n_{antecedent}"),
        )

    pairs = frequent_small_basket_pairs(baskets, MIN_SHARED_BASKETS)
    rules = pairs.select(inline(array(build_rule("a", "b"), build_rule("b", "a"))))
    support = col("n_baskets") / max(baskets.n_baskets, 1)
    bestsellers = baskets.item_counts().select(
        col("item").alias("product_id"), support.alias("score")
    )
    return union_all([rules, bestsellers])


def _rank_list_entries(entries: DataFrame) -> DataFrame:
    """Add each entry's 1-based rank within its list (``place``) and the list's ``length``."""
    sort_order = [desc("score"), asc("product_id")]
    bucketed_entries = with_range_block(entries, [asc("source"), *sort_order], "block")
    return running_totals(
        bucketed_entries, {"n": lit(1)}, sort_order, col("block"), ["source"]
    ).select(
        "source",
        "product_id",
        "score",
        (col("n_before") + 1).alias("place"),
        col("n_overall").alias("length"),
    )


def _pages_to_read(
    ranked_lists: DataFrame,
    customer_lists: DataFrame,
    owned_counts: DataFrame,
    n_products: int,
) -> DataFrame:
    """Return each customer's list pages, to a ``depth`` that leaves ``n_products`` after excluding their purchases."""
    list_lengths = ranked_lists.filter(col("place") == 1).select("source", "length")
    n_bestsellers = (
        list_lengths.filter(col("source").isNull()).agg(F.max("length")).first()[0] or 0
    )
    copurchase_lookups = lookup_join(customer_lists, owned_counts, PERSON).join(
        list_lengths, "source"
    )
    all_lookups = union_all(
        [copurchase_lookups, owned_counts.withColumn("length", lit(n_bestsellers))]
    )
    depths = all_lookups.withColumn(
        "depth", least(col("n_owned") + n_products, "length")
    )
    # Every lookup needs the first page, so only those that need more are shuffled to generate the extra page numbers.
    extra_pages = explode_range(
        depths, F.ceil(col("depth") / _PAGE_LENGTH) - 1, "number"
    )
    pages = union_all([depths.withColumn("number", lit(0)), extra_pages])
    return pages.select(PERSON, "n_owned", "depth", _page_key(col("number")))


def _join_page_entries(
    pages: DataFrame, ranked_lists: DataFrame, n_partitions: int
) -> DataFrame:
    """Join each customer's pages to their entries, salting hot pages such as the first page of bestsellers."""
    n_salts = when(col("page").isin(hot_keys(pages, "page")), n_partitions).otherwise(1)
    salted_pages = pages.withColumn("lane", pmod(F.hash(PERSON), n_salts))
    paged_entries = ranked_lists.select(
        "product_id",
        "score",
        "place",
        _page_key(floor((col("place") - 1) / _PAGE_LENGTH)),
    )
    replicated_entries = paged_entries.withColumn(
        "lane", explode(sequence(lit(0), n_salts - 1))
    )
    join_keys = ["page", "lane"]
    entries = salted_pages.repartition(n_partitions, *join_keys).join(
        replicated_entries.repartition(n_partitions, *join_keys), join_keys
    )
    return entries.filter("place <= depth").select(
        PERSON, "n_owned", "product_id", "score"
    )


def _page_key(number: Column) -> Column:
    return concat_ws(" ", number, "source").alias("page")
