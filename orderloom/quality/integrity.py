"""Key integrity and cross-table reconciliation checks. Each returns its violations, so clean data gives no rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from orderloom.functions.money import MONEY_TYPE, total, sum_or_zero
from orderloom.models.sales import (
    deduplicate_orders,
    line_value,
    scale_by_copies,
    with_order_measures,
)
from orderloom.models.statuses import DELIVERED
from orderloom.operators.frames import union_all
from orderloom.operators.joins import hot_keys, salted_join
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize

# Primary key columns per table: a string ID and, for order lines, a line number.
PRIMARY_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_reviews": ("review_id",),
}

# Key column -> relation name -> (child table to check, parent table that must contain its keys).
FOREIGN_KEYS = {
    "order_id": {
        "line_order": ("raw_order_items", "raw_orders"),
        "payment_order": ("raw_payments", "raw_orders"),
        "review_order": ("raw_reviews", "raw_orders"),
        "order_line": ("raw_orders", "raw_order_items"),
        "order_payment": ("raw_orders", "raw_payments"),
    },
    "product_id": {"line_product": ("raw_order_items", "raw_products")},
    "customer_id": {"order_customer": ("raw_orders", "raw_customers")},
    "product_category_name": {
        "product_translation": ("raw_products", "raw_category_translation")
    },
}

# Order lifecycle stages in their expected sequence, mapped to their timestamp columns.
LIFECYCLE_TIMESTAMP_COLUMNS = {
    "purchase": "order_purchase_ts",
    "approved": "order_approved_ts",
    "carrier": "order_delivered_carrier_ts",
    "delivered": "order_delivered_customer_ts",
}


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate primary keys. ``n_versions`` is 1 for exact duplicates and higher for conflicting rows.

    Duplicates are first detected from the key columns alone, so only candidate rows are compared in full.
    """

    def find_table_duplicates(name: str) -> DataFrame:
        df = tables[name]
        key_columns = PRIMARY_KEYS[name]
        id_column = PRIMARY_KEYS[name][0]
        duplicate_ids = materialize(
            df.groupBy(*key_columns)
            .count()
            .filter("count > 1")
            .select(id_column)
            .distinct()
        )
        candidates = salted_join(
            df, duplicate_ids, id_column, hot_keys(df, id_column), "left_semi"
        )
        versions = candidates.groupBy(df.columns).count()
        counts = versions.groupBy(*key_columns).agg(
            F.sum("count").alias("n_rows"), count("*").alias("n_versions")
        )
        renamed = counts.withColumnsRenamed(
            dict(zip(key_columns, ("key_value", "line_number"), strict=False))
        )
        return renamed.filter("n_rows > 1").withColumn("table_name", lit(name))

    duplicates = run_concurrently(
        tables["raw_orders"].sparkSession, find_table_duplicates, PRIMARY_KEYS
    )
    return union_all(duplicates).select(
        "table_name", "key_value", "line_number", "n_rows", "n_versions"
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values with no matching parent, and the row count for each.

    All tables that share a key column are unioned and counted in one aggregation. This avoids a join per
    relation, scans each key column once, and partially aggregates hot keys before the shuffle.
    """

    def find_column_orphans(column: str) -> DataFrame:
        relations = FOREIGN_KEYS[column]
        table_names = sorted({name for pair in relations.values() for name in pair})
        keys = union_all(
            tables[name].select(
                col(column).alias("missing_key"), lit(i).alias("source")
            )
            for i, name in enumerate(table_names)
        )
        count_exprs = (
            count_if(col("source") == i).alias(name)
            for i, name in enumerate(table_names)
        )
        orphan_counts = (
            struct(
                lit(relation).alias("relation"),
                when(col(parent) == 0, col(child)).alias("n_rows"),
            )
            for relation, (child, parent) in relations.items()
        )
        key_counts = (
            keys.dropna()
            .groupBy("missing_key")
            .agg(*count_exprs)
            .filter(least(*table_names) == 0)
        )
        return key_counts.select("missing_key", inline(array(*orphan_counts))).filter(
            col("n_rows") > 0
        )

    return union_all(map(find_column_orphans, FOREIGN_KEYS)).select(
        "relation", "missing_key", "n_rows"
    )


def find_out_of_order_stages(orders: DataFrame) -> DataFrame:
    """Return consecutive lifecycle stages whose timestamps are out of order, skipping null timestamps."""
    stages = [
        when(
            col(column).isNotNull(),
            struct(lit(stage).alias("stage"), col(column).alias("time")),
        )
        for stage, column in LIFECYCLE_TIMESTAMP_COLUMNS.items()
    ]
    pairs = (
        struct(earlier.alias("earlier"), coalesce(*stages[i + 1 :]).alias("later"))
        for i, earlier in enumerate(stages[:-1])
    )
    violations = orders.select("order_id", inline(array(*pairs))).filter(
        col("later.time") < col("earlier.time")
    )
    return violations.select(
        "order_id",
        col("earlier.stage").alias("earlier_stage"),
        col("later.stage").alias("later_stage"),
        col("earlier.time").alias("earlier_stage_ts"),
        col("later.time").alias("later_stage_ts"),
    ).distinct()


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payment total and line total differ by at least a cent, or where either is missing."""
    order_totals = items.groupBy("order_id").agg(
        total(line_value()).alias("order_value")
    )
    payment_totals = payments.select(
        "order_id", col("total_payment_value").cast(MONEY_TYPE).alias("paid_value")
    )
    mismatch_type = (
        when(col("order_value").isNull(), "no_order_value")
        .when(col("paid_value").isNull(), "no_payment")
        .when(col("paid_value") > col("order_value"), "overpaid")
        .when(col("paid_value") < col("order_value"), "underpaid")
    )
    joined = (
        deduplicate_orders(orders)
        .join(order_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
    )
    return joined.select(
        "order_id",
        "order_status",
        "order_value",
        "paid_value",
        (col("paid_value") - col("order_value")).cast(MONEY_TYPE).alias("difference"),
        mismatch_type.alias("finding"),
    ).filter(col("finding").isNotNull())


def build_revenue_bridge(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile each month's gross order value to the monthly mart's revenue and then to the category mart's.

    The two marts define revenue differently: the monthly mart includes freight and excludes lines with null
    freight, while the category mart sums item prices only.
    """
    price = col("item_price")
    freight = col("freight_value")
    order_totals = items.groupBy("order_id").agg(
        F.sum(line_value()).alias("value"),
        F.sum(when(price.isNotNull(), freight)).alias("freight"),
        F.sum(when(freight.isNull(), price)).alias("unfreighted"),
        F.sum(price).alias("price"),
    )
    is_delivered = col("order_status").eqNullSafe(DELIVERED)

    def sum_if(column: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, scale_by_copies(column)))

    return (
        with_order_measures(deduplicate_orders(orders))
        .join(order_totals, "order_id")
        .groupBy("order_month")
        .agg(
            sum_or_zero(scale_by_copies("value")).alias("gross_value"),
            sum_if("value", ~is_delivered).alias("undelivered_value"),
            sum_if("value", is_delivered).alias("monthly_revenue"),
            sum_if("freight", is_delivered).alias("freight_value"),
            sum_if("unfreighted", is_delivered).alias("price_without_freight"),
            sum_if("price", is_delivered).alias("category_revenue"),
        )
    )
