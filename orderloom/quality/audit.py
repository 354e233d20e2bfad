"""Check business invariants against the stored tables of a built warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from orderloom.functions.money import CENT, sum_or_zero
from orderloom.models.registry import TABLES
from orderloom.models.sales import line_value
from orderloom.models.statuses import filter_delivered
from orderloom.operators.frames import union_all
from orderloom.quality.data_tests import NO_NEGATIVE_PRICES
from orderloom.reporting.metrics import average_order_value
from orderloom.sources.tables import MissingTableError
from orderloom.sources.warehouse import Warehouse

AUDIT_TABLE = "quality.audit_results"

MIN_ORDER_ROWS = 90_000
MAX_ORDER_VALUE = 10_000


def audit(
    warehouse: Warehouse,
    min_order_rows: int = MIN_ORDER_ROWS,
    max_order_value: int = MAX_ORDER_VALUE,
) -> DataFrame:
    """Return one row per invariant with its ``observed`` value and whether it ``passed``.

    Raises only if a table is missing. The revenue check recomputes the total from the fact table's prices and
    freight, so it shares no logic with the monthly mart it validates.
    """
    missing_tables = [
        model.table_name
        for model in TABLES.values()
        if not warehouse.table(model.table_name).exists()
    ]
    if missing_tables:
        raise MissingTableError(
            f"The warehouse at {warehouse.root} lacks {', '.join(missing_tables)}. Build it first."
        )
    orders_df = warehouse.read("raw.raw_orders")
    fact_df = warehouse.read("marts.fct_order_items")
    monthly_revenue_df = warehouse.read("marts.mart_monthly_revenue")
    n_rows = count("*")
    is_positive_month = coalesce(
        (col("total_revenue") > 0) & (col("n_orders") > 0), lit(False)
    )
    reconciliation_df = monthly_revenue_df.select(
        col("total_revenue").alias("amount")
    ).union(filter_delivered(fact_df).select(-line_value()))
    return union_all(
        [
            _build_check(
                "raw_order_rows",
                orders_df,
                n_rows,
                lambda row_count: row_count > min_order_rows,
            ),
            _build_check(
                "average_order_value",
                monthly_revenue_df,
                average_order_value(),
                lambda value: (value > 0) & (value < max_order_value),
            ),
            _build_check(
                "revenue_gap",
                reconciliation_df,
                F.abs(sum_or_zero("amount")),
                lambda gap: gap < CENT,
            ),
            _build_check(
                "fact_orphans",
                _find_orphan_orders(fact_df, orders_df),
                coalesce(F.sum("n_lines"), lit(0)),
            ),
            _build_check(
                "fact_negative_prices",
                fact_df.filter(NO_NEGATIVE_PRICES.offends),
                n_rows,
            ),
            _build_check(
                "nonpositive_months", monthly_revenue_df, count_if(~is_positive_month)
            ),
            _build_check(
                "late_pct_out_of_range",
                warehouse.read("marts.mart_delivery_performance"),
                count_if(~col("pct_late_deliveries").between(0, 100)),
            ),
            _build_check(
                "category_key_excess",
                warehouse.read("marts.mart_category_performance"),
                n_rows - count_distinct("category"),
            ),
            _build_check(
                "customer_key_excess",
                warehouse.read("marts.dim_customers"),
                n_rows - count_distinct("customer_unique_id"),
            ),
        ]
    )


def _find_orphan_orders(fact_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    line_counts_df = fact_df.groupBy("order_id").agg(count("*").alias("n_lines"))
    return line_counts_df.join(
        orders_df.select("order_id").distinct(), "order_id", "left_anti"
    )


def _build_check(
    name: str,
    df: DataFrame,
    metric: Column,
    pass_condition: Callable[[Column], Column] = lambda observed: observed == 0,
) -> DataFrame:
    observed = col("observed")
    return df.agg(metric.alias("observed")).select(
        lit(name).alias("check_name"),
        observed.cast("double"),
        coalesce(pass_condition(observed), lit(False)).alias("passed"),
    )
