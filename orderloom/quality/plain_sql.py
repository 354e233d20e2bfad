"""DuckDB reference queries that define the expected results of the quality checks in tests."""

from __future__ import annotations

from orderloom.models.plain_sql import (
    DELIVERED_LINES,
    FCT_ORDERS,
    MODELS,
    ORDER_LINES,
    PURCHASE_DAYS,
    STG_ORDERS,
    STG_ORDER_ITEMS,
    over,
)

IS_ACCEPTED = """
order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
"""

UNACCEPTED_STATUSES = f"""
SELECT order_status, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM raw_orders
WHERE NOT {IS_ACCEPTED}
GROUP BY ALL
"""

NEGATIVE_PRICES = f"FROM ({STG_ORDER_ITEMS}) WHERE least(item_price, freight_value) < 0"

DELIVERED_WITHOUT_DATE = f"FROM ({STG_ORDERS}) WHERE order_status = 'delivered' AND order_delivered_customer_ts IS NULL"

_UNIQUE_KEYS = (
    ("stg_orders", "order_id"),
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_payments", "order_id"),
    ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_id"),
    ("dim_date", "date_day"),
    ("mart_monthly_revenue", "order_month"),
    ("mart_category_performance", "category"),
    ("mart_delivery_performance", "customer_state"),
)
_NOT_NULL_COLUMNS = (
    *_UNIQUE_KEYS,
    ("stg_orders", "order_status"),
    ("stg_customers", "customer_unique_id"),
    ("stg_products", "category_english"),
    ("stg_payments", "total_payment_value"),
    ("mart_monthly_revenue", "total_revenue"),
    *(
        ("stg_order_items", column)
        for column in ("order_id", "product_id", "item_price")
    ),
    *(
        ("fct_order_items", column)
        for column in ("order_id", "product_id", "item_price")
    ),
)
_FAILURE_QUERIES = {
    **{
        (
            model,
            key,
            "unique",
            "error",
        ): f"SELECT {key} FROM {model} GROUP BY ALL HAVING count({key}) > 1"
        for model, key in _UNIQUE_KEYS
    },
    **{
        (model, column, "not_null", "error"): f"FROM {model} WHERE {column} IS NULL"
        for model, column in _NOT_NULL_COLUMNS
    },
    ("stg_orders", "order_status", "accepted_values", "error"): UNACCEPTED_STATUSES,
    ("stg_order_items", "item_price", "no_negative_prices", "error"): NEGATIVE_PRICES,
    (
        "stg_orders",
        "order_delivered_customer_ts",
        "delivered_has_date",
        "warn",
    ): DELIVERED_WITHOUT_DATE,
}
_FAILURE_COUNTS = " UNION ALL ".join(
    f"SELECT unnest({test}), count(*) FROM ({query})"
    for test, query in _FAILURE_QUERIES.items()
)

DECLARED_TEST_REPORT = over(
    f"""
    SELECT *, if(n_failing = 0, 'pass', severity) AS status
    FROM ({_FAILURE_COUNTS}) AS counts(model_name, column_name, test_name, severity, n_failing)
    """,
    **MODELS,
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, {line_number}::bigint AS line_number,
           count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
    FROM {table} AS whole_row
    GROUP BY ALL HAVING n_rows > 1
    """
    for table, key, line_number in (
        ("raw_orders", "order_id", "NULL"),
        ("raw_order_items", "order_id", "order_item_id"),
        ("raw_reviews", "review_id", "NULL"),
    )
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, {key} AS missing_key, count(*) AS n_rows
    FROM {child} ANTI JOIN {parent} USING ({key})
    WHERE {key} IS NOT NULL
    GROUP BY ALL
    """
    for relation, child, parent, key in (
        ("line_order", "raw_order_items", "raw_orders", "order_id"),
        ("payment_order", "raw_payments", "raw_orders", "order_id"),
        ("review_order", "raw_reviews", "raw_orders", "order_id"),
        ("order_line", "raw_orders", "raw_order_items", "order_id"),
        ("order_payment", "raw_orders", "raw_payments", "order_id"),
        ("line_product", "raw_order_items", "raw_products", "product_id"),
        ("order_customer", "raw_orders", "raw_customers", "customer_id"),
        (
            "product_translation",
            "raw_products",
            "raw_category_translation",
            "product_category_name",
        ),
    )
)

_VALIDATED_CUSTOMERS = """
SELECT *, if(customer_unique_id IS NULL OR customer_state IS NULL, 'null_value', 'kept') AS outcome FROM raw_customers
"""
_VALIDATED_ORDERS = f"""
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY order_id) > 1 THEN 'duplicate'
    WHEN ({IS_ACCEPTED}) IS NOT TRUE THEN 'bad_status'
    WHEN order_purchase_timestamp IS NULL THEN 'null_value'
    WHEN customer_id IN (SELECT customer_id FROM ({_VALIDATED_CUSTOMERS}) WHERE outcome = 'kept') THEN 'kept'
    ELSE 'orphan' END AS outcome
FROM raw_orders
"""
_HAS_VALID_ORDER = (
    f"order_id IN (SELECT order_id FROM ({_VALIDATED_ORDERS}) WHERE outcome = 'kept')"
)
_VALIDATED_ITEMS = f"""
SELECT *, CASE
    WHEN product_id IS NULL OR price + freight_value IS NULL THEN 'null_value'
    WHEN least(price, freight_value) < 0 THEN 'negative'
    WHEN {_HAS_VALID_ORDER} THEN 'kept'
    ELSE 'orphan' END AS outcome
FROM raw_order_items
"""
_VALIDATED_PAYMENTS = f"""
SELECT *, CASE WHEN payment_value IS NULL THEN 'null_value' WHEN {_HAS_VALID_ORDER} THEN 'kept' ELSE 'orphan' END
    AS outcome
FROM raw_payments
"""

# One query per validated table, returning every row with its validation outcome.
VALIDATED_TABLES = {
    "raw_customers": _VALIDATED_CUSTOMERS,
    "raw_orders": _VALIDATED_ORDERS,
    "raw_order_items": _VALIDATED_ITEMS,
    "raw_payments": _VALIDATED_PAYMENTS,
}

QUARANTINE_OUTCOMES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, outcome, count(*) AS n_rows FROM ({query}) GROUP BY ALL"
    for table, query in VALIDATED_TABLES.items()
)

PAYMENT_RECONCILIATION = f"""
SELECT order_id, order_status, order_value, total_payment_value AS paid_value, paid_value - order_value AS difference,
       CASE WHEN order_value IS NULL THEN 'no_order_value' WHEN paid_value IS NULL THEN 'no_payment'
            WHEN difference >= 0.01 THEN 'overpaid' WHEN difference <= -0.01 THEN 'underpaid' END AS finding
FROM ({FCT_ORDERS})
WHERE finding IS NOT NULL
"""

REVENUE_BRIDGE = f"""
SELECT order_month,
       coalesce(sum(item_total_value), 0) AS gross_value,
       coalesce(sum(item_total_value) FILTER (NOT delivered), 0) AS undelivered_value,
       coalesce(sum(item_total_value) FILTER (delivered), 0) AS monthly_revenue,
       coalesce(sum(freight_value) FILTER (delivered AND item_price IS NOT NULL), 0) AS freight_value,
       coalesce(sum(item_price) FILTER (delivered AND freight_value IS NULL), 0) AS price_without_freight,
       coalesce(sum(item_price) FILTER (delivered), 0) AS category_revenue
FROM (SELECT *, order_status IS NOT DISTINCT FROM 'delivered' AS delivered FROM ({ORDER_LINES}))
GROUP BY order_month
"""

LIFECYCLE_ORDER = f"""
WITH stages AS (
    SELECT DISTINCT order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['purchase', 'approved', 'carrier', 'delivered']) AS stage,
           unnest([order_purchase_ts, order_approved_ts, order_delivered_carrier_ts, order_delivered_customer_ts]) AS ts
    FROM ({STG_ORDERS})
)
SELECT order_id, stage AS earlier_stage, lead(stage) OVER life AS later_stage,
       ts AS earlier_stage_ts, lead(ts) OVER life AS later_stage_ts
FROM stages
WHERE ts IS NOT NULL
WINDOW life AS (PARTITION BY order_id ORDER BY place)
QUALIFY later_stage_ts < earlier_stage_ts
"""

_AS_OF = "TIMESTAMP '2024-03-13 00:00:00'"
_FRESHNESS_COLUMNS = f"""
max(ts) FILTER (ts <= {_AS_OF}) AS latest_ts, (epoch_us({_AS_OF}) - epoch_us(latest_ts)) // 3600000000 AS age_hours,
count(*) FILTER (ts > {_AS_OF}) AS n_future, count(*) - count(ts) AS n_undated,
CASE WHEN age_hours < 48 THEN 'pass' WHEN age_hours < 168 THEN 'warn' ELSE 'error' END AS status
"""
SOURCE_FRESHNESS = f"""
SELECT 'raw_orders' AS source_name, {_FRESHNESS_COLUMNS} FROM (SELECT order_purchase_timestamp AS ts FROM raw_orders)
UNION ALL SELECT 'raw_reviews', {_FRESHNESS_COLUMNS} FROM (SELECT review_answer_timestamp AS ts FROM raw_reviews)
UNION ALL SELECT 'raw_order_changes', {_FRESHNESS_COLUMNS} FROM (SELECT received_at AS ts FROM raw_order_changes)
UNION ALL SELECT 'landed:' || extract_name, {_FRESHNESS_COLUMNS}
FROM (SELECT extract_name, landed_at AS ts FROM landed_records) GROUP BY extract_name
"""

DAILY_VOLUME = f"""
WITH days AS (
    SELECT date_day, count(DISTINCT order_id) AS n_orders
    FROM ({PURCHASE_DAYS}) LEFT JOIN raw_orders ON order_purchase_timestamp::date = date_day
    GROUP BY date_day
)
SELECT *, if(count(*) OVER weeks = 28, avg(n_orders) OVER weeks, NULL) AS baseline_mean,
       if(count(*) OVER weeks = 28, stddev_samp(n_orders) OVER weeks, NULL) AS baseline_stddev,
       abs(n_orders - baseline_mean) > 3 * baseline_stddev + 1e-9 AS is_anomaly
FROM days
WINDOW weeks AS (ORDER BY date_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

PRICE_DRIFT = f"""
WITH shares AS (
    SELECT category, order_month, band, count(*) AS n_lines,
           (count(*) FILTER (own_band = band) + 1) / (n_lines + 6) AS share
    FROM (
        SELECT category, order_month, unnest(range(6)) AS band,
               len([cut FOR cut IN [25, 50, 100, 200, 400] IF item_price >= cut]) AS own_band
        FROM ({DELIVERED_LINES})
        WHERE item_price IS NOT NULL
    )
    GROUP BY category, order_month, band
)
SELECT later.category, later.order_month, later.n_lines, earlier.n_lines AS n_lines_before,
       sum((later.share - earlier.share) * ln(later.share / earlier.share)) AS psi
FROM shares AS later JOIN shares AS earlier USING (category, band)
WHERE later.order_month = earlier.order_month + INTERVAL 1 MONTH
GROUP BY ALL
"""

PRICE_OUTLIERS = """
WITH usual AS (
    SELECT product_id, median((price * 100)::bigint) AS cents, count(price) AS n_product_lines
    FROM raw_order_items
    GROUP BY product_id HAVING n_product_lines >= 5 AND cents > 0
)
SELECT order_id, order_item_id, product_id, price AS item_price, cents / 100 AS median_price, n_product_lines,
       CASE WHEN price * 100 > cents * 10 THEN 'high' WHEN price * 1000 < cents THEN 'low' END AS direction
FROM raw_order_items JOIN usual USING (product_id)
WHERE direction IS NOT NULL
"""

SPELLING_VARIANTS = """
WITH labels(table_name, column_name, spelling) AS (
    SELECT 'raw_orders', 'order_status', order_status FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'customer_state', customer_state FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'customer_city', customer_city FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name FROM raw_products
    UNION ALL SELECT 'raw_payments', 'payment_type', payment_type FROM raw_payments
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(n_rows) OVER alike AS n_usual_rows
FROM (SELECT *, count(*) AS n_rows FROM labels GROUP BY ALL)
WINDOW alike AS (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY n_rows DESC, spelling DESC)
QUALIFY spelling <> usual_spelling
"""
