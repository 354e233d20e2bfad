"""Rankings of products and sellers by delivered revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from orderloom.functions.money import zero_if_null, ratio, total, sum_or_zero
from orderloom.models.sales import (
    delivered_orders,
    scale_by_copies,
    with_category,
    with_lines,
)
from orderloom.operators.ordered import running_totals, with_range_block, with_rank
from orderloom.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}
UNSOLD_CLASS = "D"


def aggregate_product_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate items sold and revenue per product over delivered order lines with a non-null price."""
    return (
        with_lines(
            delivered_orders(orders), items.dropna(subset=["product_id", "item_price"])
        )
        .groupBy("product_id")
        .agg(
            F.sum("n_copies").alias("n_items_sold"),
            total(scale_by_copies("item_price")).alias("item_revenue"),
        )
    )


def get_top_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, with their share of category revenue.

    Spark applies the top-N limit within each task before the ranking shuffle. This optimization requires the
    window to compute only the rank, so category totals are aggregated separately.
    """
    product_sales = materialize(
        with_category(aggregate_product_sales(orders, items), products)
    )
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("item_revenue"), "product_id")
    )
    top_ranked = product_sales.withColumn("product_rank", rank).filter(
        col("product_rank") <= top_n
    )
    category_totals = product_sales.groupBy("category").agg(
        F.sum("item_revenue").alias("category_revenue")
    )
    share = ratio(col("item_revenue"), col("category_revenue")).alias("category_share")
    return top_ranked.join(category_totals, "category").select(
        "category", "product_rank", "product_id", "n_items_sold", "item_revenue", share
    )


def assign_abc_classes(
    orders: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Rank the catalog by revenue and assign ABC classes by cumulative share. Products without revenue are unranked."""
    revenue = col("item_revenue")
    catalog_sales = catalog.select("product_id").join(
        aggregate_product_sales(orders, items), "product_id", "left"
    )
    sort_keys = [revenue.desc(), col("product_id")]
    ranked = running_totals(
        with_range_block(
            catalog_sales.select(
                "product_id", zero_if_null(revenue).alias("item_revenue")
            ),
            sort_keys,
            "block",
        ),
        {"products": lit(1), "revenue": greatest(revenue, lit(0))},
        sort_keys,
        col("block"),
    )
    preceding_revenue = col("revenue_before")
    total_revenue = col("revenue_overall")
    abc_class = coalesce(
        *(
            when(preceding_revenue * 100 < total_revenue * threshold, name)
            for name, threshold in ABC_THRESHOLDS.items()
        )
    )
    return ranked.select(
        "product_id",
        revenue,
        when(revenue > 0, col("products_before") + 1).alias("revenue_rank"),
        when(revenue > 0, ratio(preceding_revenue + revenue, total_revenue)).alias(
            "cumulative_share"
        ),
        when(revenue > 0, abc_class).otherwise(UNSOLD_CLASS).alias("abc_class"),
    )


def compute_seller_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each seller's delivered volume, revenue rank and counts of orders dispatched or delivered late."""
    per_order = (
        with_lines(delivered_orders(orders), items.filter(col("seller_id").isNotNull()))
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("n_copies").alias("n_lines"),
            F.sum(scale_by_copies("item_price")).alias("revenue"),
            bool_or(col("order_delivered_carrier_ts") > col("shipping_limit_ts")).alias(
                "dispatched_late"
            ),
            bool_or("is_late_delivery").alias("delivered_late"),
        )
    )
    sellers = per_order.groupBy("seller_id").agg(
        F.sum("n_lines").alias("n_items_sold"),
        count("*").alias("n_orders"),
        sum_or_zero("revenue").alias("item_revenue"),
        count_if("dispatched_late").alias("n_late_dispatch"),
        count_if("delivered_late").alias("n_late_delivery"),
    )
    return with_rank(materialize(sellers), "item_revenue", "revenue_rank").select(
        "seller_id",
        "n_items_sold",
        "n_orders",
        "item_revenue",
        "revenue_rank",
        "n_late_dispatch",
        "n_late_delivery",
    )
