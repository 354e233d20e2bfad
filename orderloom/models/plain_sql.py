"""Reference implementations of the models, written in plain DuckDB SQL over the raw tables.

Every package has such a module. The jobs never run this SQL: it favors clarity over scalability and
provides the expected results that the tests compare the Spark output against.
"""

from __future__ import annotations

from decimal import Decimal


def rounded_ratio_sql(amount: str, count: str, scale: int) -> str:
    """Return SQL that divides a two-decimal amount by a count, rounding half away from zero in integer arithmetic."""
    unscaled_ratio = f"(abs(({amount}) * 100)::hugeint * {2 * 10**scale} + 100 * {count}) // nullif(200 * {count}, 0)"
    return f"((sign({amount}) * ({unscaled_ratio}))::decimal(30, 0) * {Decimal(1).scaleb(-scale)})"


def over(query: str, **table_overrides: str) -> str:
    """Wrap ``query`` in CTEs that override the named input tables with the results of other queries."""
    override_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({subquery})"
        for name, subquery in table_overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in table_overrides)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


STG_ORDERS = """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS order_purchase_ts,
       order_approved_at AS order_approved_ts,
       order_delivered_carrier_date AS order_delivered_carrier_ts,
       order_delivered_customer_date AS order_delivered_customer_ts,
       order_estimated_delivery_date AS order_estimated_delivery_ts
FROM raw_orders
"""

STG_ORDER_ITEMS = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts,
       price AS item_price, freight_value
FROM raw_order_items
"""

# DuckDB's upper() maps characters one to one, whereas full Unicode case mapping converts a sharp s to "SS".
STG_CUSTOMERS = "SELECT * REPLACE (upper(replace(customer_state, 'ß', 'ss')) AS customer_state) FROM raw_customers"

STG_PAYMENTS = """
SELECT order_id, sum(payment_value) AS total_payment_value, max(payment_installments) AS max_installments,
       count(*) AS payment_row_count,
       first(payment_type ORDER BY payment_value DESC, payment_type DESC)
           FILTER (payment_type IS NOT NULL AND payment_value IS NOT NULL) AS primary_payment_type
FROM raw_payments
GROUP BY order_id
"""

DIM_PRODUCTS = """
SELECT product_id, product_category_name,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category_english,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
"""

CUSTOMER_LOCATION_COUNTS = f"""
SELECT customer_unique_id, customer_state, customer_city, count(DISTINCT customer_id) AS n_accounts
FROM ({STG_CUSTOMERS})
GROUP BY ALL
"""

_MOST_COMMON_FIRST = "ORDER BY n_accounts DESC, customer_state DESC NULLS LAST, customer_city DESC NULLS LAST"
DIM_CUSTOMERS = f"""
SELECT customer_unique_id,
       first(customer_state {_MOST_COMMON_FIRST}) FILTER (customer_state IS NOT NULL) AS customer_state,
       first(customer_city {_MOST_COMMON_FIRST}) FILTER (customer_city IS NOT NULL) AS customer_city,
       sum(n_accounts)::bigint AS order_account_count
FROM ({CUSTOMER_LOCATION_COUNTS})
GROUP BY customer_unique_id
"""

PURCHASE_DAYS = """
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS date_day
FROM (SELECT order_purchase_timestamp::date AS day FROM raw_orders)
"""

DIM_DATE = f"""
SELECT date_day, year(date_day) AS year, month(date_day) AS month, day(date_day) AS day_of_month,
       dayofweek(date_day) AS day_of_week, strftime(date_day, '%Y-%m') AS year_month,
       monthname(date_day) AS month_name, isodow(date_day) >= 6 AS is_weekend
FROM ({PURCHASE_DAYS})
"""

# All order rows, including duplicates, with their account columns and measures.
ORDER_ROWS = f"""
SELECT *, date_trunc('month', order_purchase_ts)::date AS order_month,
       order_delivered_customer_ts::date - order_purchase_ts::date AS delivery_days,
       order_delivered_customer_ts > order_estimated_delivery_ts AS is_late_delivery
FROM ({STG_ORDERS}) LEFT JOIN ({STG_CUSTOMERS}) USING (customer_id)
"""
ORDERS = f"SELECT DISTINCT * FROM ({ORDER_ROWS})"
DELIVERED_ORDERS = f"FROM ({ORDERS}) WHERE order_status = 'delivered'"

# All order lines with their value and category, including lines with no matching order.
LINES = f"""
SELECT line.*, item_price + freight_value AS item_total_value, coalesce(category_english, 'unknown') AS category
FROM ({STG_ORDER_ITEMS}) AS line LEFT JOIN ({DIM_PRODUCTS}) USING (product_id)
"""
ORDER_LINES = f"FROM ({LINES}) JOIN ({ORDER_ROWS}) USING (order_id)"
DELIVERED_LINES = f"{ORDER_LINES} WHERE order_status = 'delivered'"

FCT_ORDER_ITEMS = f"""
SELECT order_id, order_item_id, product_id, seller_id, customer_unique_id, customer_state, customer_city,
       order_status, order_purchase_ts, order_delivered_customer_ts, order_estimated_delivery_ts, order_month,
       item_price, freight_value, item_total_value, total_payment_value::double AS order_total_payment_value,
       primary_payment_type, max_installments, delivery_days, is_late_delivery
FROM ({ORDER_LINES}) LEFT JOIN ({STG_PAYMENTS}) USING (order_id)
"""

FCT_ORDERS = f"""
SELECT order_id, order_status, order_month, customer_unique_id, customer_state,
       count(order_item_id) AS n_lines, count(DISTINCT product_id) AS n_products,
       count(DISTINCT seller_id) AS n_sellers, sum(item_total_value) AS order_value,
       total_payment_value, delivery_days, is_late_delivery
FROM ({ORDERS}) LEFT JOIN ({LINES}) USING (order_id) LEFT JOIN ({STG_PAYMENTS}) USING (order_id)
GROUP BY ALL
"""

FCT_SELLER_PAYMENTS = f"""
WITH shares AS (
    SELECT order_id, seller_id, sum(item_total_value) AS seller_value, (total_payment_value * 100)::hugeint AS paid,
           paid * (seller_value * 100)::hugeint // (sum(seller_value) OVER (PARTITION BY order_id) * 100)::hugeint
               AS cents
    FROM ({LINES}) JOIN ({STG_PAYMENTS}) USING (order_id)
    WHERE item_total_value > 0 AND total_payment_value IS NOT NULL
    GROUP BY order_id, seller_id, total_payment_value
)
SELECT order_id, seller_id, seller_value, 0.01 * (cents + if(
    row_number() OVER (PARTITION BY order_id ORDER BY seller_value DESC, seller_id DESC NULLS LAST) = 1,
    paid - sum(cents) OVER (PARTITION BY order_id), 0
))::decimal(30, 0) AS seller_payment
FROM shares
UNION ALL
SELECT order_id, NULL, NULL, total_payment_value
FROM ({STG_PAYMENTS}) ANTI JOIN shares USING (order_id)
WHERE total_payment_value IS NOT NULL
"""

MART_MONTHLY_REVENUE = f"""
SELECT order_month, count(DISTINCT order_id) AS n_orders, sum(item_total_value) AS total_revenue,
       {rounded_ratio_sql("total_revenue", "n_orders", 2)} AS avg_order_value
FROM ({DELIVERED_LINES})
GROUP BY order_month
"""

MART_CATEGORY_PERFORMANCE = f"""
SELECT category, count(*) AS n_items_sold, count(DISTINCT order_id) AS n_orders, sum(item_price) AS total_revenue,
       {rounded_ratio_sql("total_revenue", "count(item_price)", 2)} AS avg_item_price
FROM ({DELIVERED_LINES})
GROUP BY category
"""

ORDER_VALUES = f"""
SELECT order_id, order_month, n_copies, sum(item_total_value) AS order_value
FROM ({DELIVERED_LINES}) JOIN (SELECT order_id, count(*) AS n_copies FROM raw_orders GROUP BY ALL) USING (order_id)
GROUP BY ALL
"""

ORDER_DELIVERY_DAYS = f"""
SELECT DISTINCT order_id, customer_state, delivery_days, is_late_delivery
FROM ({DELIVERED_LINES})
WHERE delivery_days IS NOT NULL
"""

MART_DELIVERY_PERFORMANCE = f"""
SELECT customer_state, count(*) AS n_orders, {rounded_ratio_sql("sum(delivery_days)", "n_orders", 1)} AS avg_delivery_days,
       {rounded_ratio_sql("100 * count(*) FILTER (is_late_delivery)", "n_orders", 2)} AS pct_late_deliveries
FROM ({ORDER_DELIVERY_DAYS})
GROUP BY customer_state
"""

MODELS = {
    "stg_orders": STG_ORDERS,
    "stg_order_items": STG_ORDER_ITEMS,
    "stg_customers": STG_CUSTOMERS,
    "stg_products": DIM_PRODUCTS,
    "stg_payments": STG_PAYMENTS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_date": DIM_DATE,
    "fct_order_items": FCT_ORDER_ITEMS,
    "mart_monthly_revenue": MART_MONTHLY_REVENUE,
    "mart_category_performance": MART_CATEGORY_PERFORMANCE,
    "mart_delivery_performance": MART_DELIVERY_PERFORMANCE,
}
