"""DuckDB reference queries that give the tests the expected results of the warehouse-level jobs."""

from __future__ import annotations

from orderloom.incremental.plain_sql import ORDERS_CHANGE_MERGE
from orderloom.ingest.plain_sql import LOADED_TABLES, typed_records_sql
from orderloom.models.plain_sql import MODELS, over
from orderloom.quality.plain_sql import DECLARED_TEST_REPORT, VALIDATED_TABLES
from orderloom.reporting.plain_sql import HEADLINE_METRICS
from orderloom.sources.schemas import EXTRACTS, RAW_TABLES

_AMOUNTS = {
    "stg_order_items": "item_price",
    "stg_payments": "total_payment_value",
    "fct_order_items": "item_total_value",
    "mart_monthly_revenue": "total_revenue",
    "mart_category_performance": "total_revenue",
}

WAREHOUSE_FULL_REFRESH = " UNION ALL ".join(f"""
    SELECT '{name}' AS model_name, if(model_name LIKE 'stg%', 'staging', 'marts') AS schema_name,
           if(schema_name = 'staging', 'view', 'table') AS "materialized", count(*) AS n_rows,
           sum({_AMOUNTS.get(name, "NULL")}::decimal(38, 2)) AS amount
    FROM ({query})
    """ for name, query in MODELS.items())

WAREHOUSE_REFRESH_RESUME = f"""
SELECT model_name, if(model_name LIKE 'mart%', 2, 1) AS finished_in_run, n_rows
FROM ({WAREHOUSE_FULL_REFRESH})
WHERE schema_name = 'marts'
"""

WAREHOUSE_INCREMENTAL_UPDATE = over(
    f"FROM ({WAREHOUSE_FULL_REFRESH}) WHERE schema_name = 'marts'",
    raw_orders=ORDERS_CHANGE_MERGE,
)

KEY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT CASE '{name[:3]}' WHEN 'raw' THEN 'raw' WHEN 'stg' THEN 'staging' ELSE 'marts' END AS schema_name,
           '{name}' AS table_name, if(schema_name = 'staging', 'view', 'table') AS "materialized",
           count(*) AS n_rows, count(DISTINCT first_column) AS n_keys
    FROM ({query}) AS renamed(first_column)
    """
    for name, query in ({name: f"FROM {name}" for name in RAW_TABLES} | MODELS).items()
)


def _with_second_storefront(extract: str) -> str:
    key = EXTRACTS[extract].names[0]
    columns = ", ".join(EXTRACTS[extract].names)
    accepted_sql = (
        f"SELECT {columns} FROM ({typed_records_sql(extract)}) WHERE {key} IS NOT NULL"
    )
    if extract in ("order_items", "payments"):
        return f"FROM raw_{extract} UNION ALL {accepted_sql}"
    is_latest = f"row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, file_name DESC, record_no DESC) = 1"
    return f"FROM raw_{extract} ANTI JOIN ({accepted_sql}) USING ({key}) UNION ALL ({accepted_sql} QUALIFY {is_latest})"


COMBINED_RAW_TABLES = {
    f"raw_{name}": _with_second_storefront(name) for name in EXTRACTS
}

_ALL_TOTALS = (
    f"SELECT model_name AS table_name, n_rows, amount FROM ({WAREHOUSE_FULL_REFRESH})"
    + "".join(
        f" UNION ALL SELECT '{name}', count(*), NULL FROM {name}" for name in RAW_TABLES
    )
)
WAREHOUSE_ADD_STOREFRONT = f"""
FROM (SELECT table_name, n_rows AS n_rows_before FROM ({_ALL_TOTALS}))
JOIN ({over(_ALL_TOTALS, **COMBINED_RAW_TABLES)}) USING (table_name)
"""

HOUSE_RULE_RESULTS = over(
    """
    WITH found(test_name, model_name, severity, n) AS (
        SELECT 'line_key', 'stg_order_items', 'warn', count(*)
        FROM (SELECT order_id, order_item_id FROM stg_order_items GROUP BY ALL HAVING count(*) > 1)
        UNION ALL SELECT 'payment_type', 'stg_payments', 'warn', count(DISTINCT primary_payment_type) FROM stg_payments
                  WHERE primary_payment_type NOT IN ('credit_card', 'bank_slip', 'debit_card', 'wallet', 'voucher')
        UNION ALL SELECT 'order_customer', 'stg_orders', 'warn', count(customer_id)
                  FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
        UNION ALL SELECT 'delivery_order', 'fct_order_items', 'warn', count(*)
                  FROM fct_order_items WHERE delivery_days < 0
        UNION ALL SELECT 'product_weight', 'dim_products', 'error', count(*) - count(product_weight_g) FROM dim_products
        UNION ALL SELECT 'category_revenue', 'mart_category_performance', 'error', count(*) - count(total_revenue)
                  FROM mart_category_performance
        UNION ALL SELECT 'late_pct_range', 'mart_delivery_performance', 'error', count(*)
                  FROM mart_delivery_performance WHERE pct_late_deliveries NOT BETWEEN 0 AND 100
    )
    SELECT test_name, model_name, severity,
           if(test_name = 'category_revenue' AND n_weightless > 0, NULL, n) AS n_failing,
           CASE WHEN n_failing IS NULL THEN 'skipped' WHEN n_failing = 0 THEN 'pass' ELSE severity END AS status
    FROM found, (SELECT n AS n_weightless FROM found WHERE test_name = 'product_weight')
    """,
    **MODELS,
)

# Direct and transitive dependencies of each model.
_FACT_UPSTREAM = ["stg_orders", "stg_order_items", "stg_customers", "stg_payments"]
_UPSTREAM = {
    "dim_customers": ["stg_customers"],
    "dim_products": ["stg_products"],
    "dim_date": ["stg_orders"],
    "fct_order_items": _FACT_UPSTREAM,
    "mart_monthly_revenue": [*_FACT_UPSTREAM, "fct_order_items"],
    "mart_category_performance": [
        *_FACT_UPSTREAM,
        "fct_order_items",
        "stg_products",
        "dim_products",
    ],
    "mart_delivery_performance": [*_FACT_UPSTREAM, "fct_order_items"],
}

WAREHOUSE_BUILD = f"""
WITH tested AS MATERIALIZED (
    SELECT model_name, count(*) FILTER (status = 'error') AS n_errors, bool_or(status = 'warn') AS warned
    FROM ({DECLARED_TEST_REPORT})
    GROUP BY ALL
), blocked AS (
    SELECT DISTINCT needs.model_name, true AS skipped
    FROM (VALUES {", ".join(map(str, _UPSTREAM.items()))}) AS needs(model_name, upstream)
    JOIN tested ON list_contains(upstream, tested.model_name) AND n_errors > 0
)
SELECT model_name,
       CASE WHEN skipped THEN 'skipped' WHEN n_errors > 0 THEN 'failed' WHEN warned THEN 'warned' ELSE 'passed' END
           AS status,
       if(skipped, NULL, n_rows) AS n_rows, if(skipped, NULL, n_errors) AS n_failed_tests
FROM tested JOIN ({WAREHOUSE_FULL_REFRESH}) USING (model_name) LEFT JOIN blocked USING (model_name)
"""

WAREHOUSE_BUILD_QUARANTINED = over(
    WAREHOUSE_BUILD,
    **{
        name: f"SELECT * FROM ({validated_sql}) WHERE outcome = 'kept'"
        for name, validated_sql in VALIDATED_TABLES.items()
    },
)

WAREHOUSE_AUDIT = over(
    f"""
    SELECT check_name, observed::double AS observed, coalesce(CASE check_name
        WHEN 'raw_order_rows' THEN observed > 90000
        WHEN 'average_order_value' THEN observed > 0 AND observed < 10000
        ELSE observed < 0.01 END, false) AS passed
    FROM (
        SELECT 'raw_order_rows' AS check_name, count(*) AS observed FROM raw_orders
        UNION ALL SELECT 'average_order_value', average_order_value FROM ({HEADLINE_METRICS})
        UNION ALL SELECT 'revenue_gap', abs(coalesce(sum(item_price + freight_value), 0)
                                            - (SELECT coalesce(sum(total_revenue), 0) FROM mart_monthly_revenue))
                  FROM fct_order_items WHERE order_status = 'delivered'
        UNION ALL SELECT 'fact_orphans', count(*) FROM fct_order_items ANTI JOIN raw_orders USING (order_id)
        UNION ALL SELECT 'fact_negative_prices', count(*)
                  FROM fct_order_items WHERE least(item_price, freight_value) < 0
        UNION ALL SELECT 'nonpositive_months', count(*)
                  FROM mart_monthly_revenue WHERE (total_revenue > 0 AND n_orders > 0) IS NOT TRUE
        UNION ALL SELECT 'late_pct_out_of_range', count(*)
                  FROM mart_delivery_performance WHERE pct_late_deliveries NOT BETWEEN 0 AND 100
        UNION ALL SELECT 'category_key_excess', count(*) - count(DISTINCT category) FROM mart_category_performance
        UNION ALL SELECT 'customer_key_excess', count(*) - count(DISTINCT customer_unique_id) FROM dim_customers
    )
    """,
    **MODELS,
)

LANDED_FILES_TO_METRICS = over(
    f"""
    FROM (
        SELECT bool_and(status <> 'error') AS build_passed, max(n_failing) FILTER (severity = 'warn') AS n_warn_rows
        FROM ({DECLARED_TEST_REPORT})
    )
    LEFT JOIN (SELECT true AS build_passed, * FROM ({HEADLINE_METRICS})) USING (build_passed)
    """,
    **LOADED_TABLES,
)
