"""Reference DuckDB queries that define the expected test results for the exact analyses."""

from __future__ import annotations

from orderloom.models.plain_sql import (
    DELIVERED_LINES,
    DELIVERED_ORDERS,
    DIM_CUSTOMERS,
    LINES,
    ORDERS,
    PURCHASE_DAYS,
)

STAR_REVENUE_BY_WEEKDAY = f"""
SELECT home.customer_state AS home_state, category, dayofweek(order_purchase_ts) AS day_of_week,
       isodow(order_purchase_ts) >= 6 AS is_weekend, count(*) AS n_items_sold,
       count(DISTINCT customer_unique_id) AS n_customers, sum(item_price) AS item_revenue
FROM ({DELIVERED_LINES}) LEFT JOIN ({DIM_CUSTOMERS}) AS home USING (customer_unique_id)
GROUP BY ALL
"""

REVENUE_CUBE = f"""
SELECT grouping(order_month, customer_state, category)::int AS grouping_level, order_month, customer_state, category,
       count(*) AS n_items_sold, count(DISTINCT order_id) AS n_orders,
       sum(item_price) AS item_revenue, sum(item_total_value) AS total_revenue
FROM ({DELIVERED_LINES})
GROUP BY CUBE (order_month, customer_state, category) HAVING n_items_sold > 0
"""

DAILY_REVENUE_TREND = f"""
SELECT *, sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS revenue_7d,
       avg(revenue) OVER (ORDER BY date_day ROWS 27 PRECEDING) AS avg_revenue_28d,
       sum(revenue) OVER (ORDER BY date_day) AS cumulative_revenue
FROM (
    SELECT date_day, count(DISTINCT order_id) AS n_orders, coalesce(sum(item_total_value), 0) AS revenue
    FROM ({PURCHASE_DAYS}) LEFT JOIN ({DELIVERED_LINES}) ON order_purchase_ts::date = date_day
    GROUP BY date_day
)
"""

CATEGORY_MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT category, order_month, sum(item_price) AS item_revenue
    FROM ({DELIVERED_LINES})
    WHERE item_price IS NOT NULL AND order_month IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       this.item_revenue / nullif(sum(this.item_revenue) OVER (PARTITION BY this.order_month), 0) AS month_share,
       (this.item_revenue - mom.item_revenue) / nullif(mom.item_revenue, 0) AS growth_mom,
       (this.item_revenue - yoy.item_revenue) / nullif(yoy.item_revenue, 0) AS growth_yoy
FROM months AS this
LEFT JOIN months AS mom ON mom.category = this.category AND mom.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN months AS yoy ON yoy.category = this.category AND yoy.order_month = this.order_month - INTERVAL 1 YEAR
"""

PAYMENT_MIX_BY_MONTH = f"""
SELECT order_month, payment_type, count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
       sum(payment_value) AS payment_total,
       payment_total / nullif(sum(payment_total) OVER (PARTITION BY order_month), 0) AS month_share,
       avg(payment_installments) AS avg_installments
FROM raw_payments JOIN ({DELIVERED_ORDERS}) USING (order_id)
GROUP BY order_month, payment_type
"""

BUYER_LINES = f"FROM ({DELIVERED_LINES}) WHERE customer_unique_id IS NOT NULL AND order_purchase_ts IS NOT NULL"

CUSTOMER_LIFETIME_VALUE = f"""
WITH gaps AS (
    SELECT customer_unique_id, day - lag(day) OVER (PARTITION BY customer_unique_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_unique_id, order_purchase_ts::date AS day FROM ({BUYER_LINES}))
)
SELECT customer_unique_id, min(order_purchase_ts) AS first_purchase_ts, max(order_purchase_ts) AS last_purchase_ts,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(item_total_value), 0) AS lifetime_value,
       lifetime_value / n_orders AS avg_order_value, median_gap_days
FROM ({BUYER_LINES})
JOIN (SELECT customer_unique_id, median(gap) AS median_gap_days FROM gaps GROUP BY ALL) USING (customer_unique_id)
GROUP BY customer_unique_id, median_gap_days
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::int AS months_since,
           count(DISTINCT customer_unique_id) AS n_active, coalesce(sum(item_total_value), 0) AS revenue
    FROM (SELECT *, min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM ({BUYER_LINES}))
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, n_active, n_active / cohort_size AS retention, revenue
FROM cells JOIN (SELECT cohort_month, n_active AS cohort_size FROM cells WHERE months_since = 0) USING (cohort_month)
"""

CUSTOMER_GROWTH_ACCOUNTING = f"""
WITH active AS (
    SELECT DISTINCT customer_unique_id, order_month,
           order_month = min(order_month) OVER (PARTITION BY customer_unique_id) AS is_new
    FROM ({BUYER_LINES})
), expected AS (SELECT customer_unique_id, (order_month + INTERVAL 1 MONTH)::date AS order_month, 1 AS due FROM active)
SELECT order_month, count(is_new) AS n_active, count(*) FILTER (is_new) AS n_new,
       count(due) FILTER (NOT is_new) AS n_retained, n_active - n_new - n_retained AS n_returned,
       count(due) FILTER (is_new IS NULL) AS n_lapsed
FROM (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::date AS order_month
    FROM active
) LEFT JOIN (FROM active FULL JOIN expected USING (customer_unique_id, order_month)) USING (order_month)
GROUP BY order_month
"""

RFM_METRICS = f"""
SELECT customer_unique_id, max(max(order_purchase_ts::date)) OVER () - max(order_purchase_ts::date) AS recency_days,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(item_total_value), 0) AS revenue
FROM ({BUYER_LINES})
GROUP BY customer_unique_id
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::int AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::int AS m_score
FROM ({RFM_METRICS})
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY item_revenue DESC, product_id)::int AS product_rank,
       product_id, n_items_sold, item_revenue,
       item_revenue / nullif(sum(item_revenue) OVER (PARTITION BY category), 0) AS category_share
FROM (
    SELECT category, product_id, count(*) AS n_items_sold, sum(item_price) AS item_revenue
    FROM ({DELIVERED_LINES})
    WHERE product_id IS NOT NULL AND item_price IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 5
"""

PRODUCT_ABC_CLASSES = f"""
WITH sold AS (
    SELECT product_id, coalesce(sum(item_price), 0) AS item_revenue
    FROM raw_products LEFT JOIN ({DELIVERED_LINES}) USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT product_id, row_number() OVER best AS revenue_rank, sum(item_revenue) OVER best AS so_far,
           sum(item_revenue) OVER () AS overall
    FROM sold
    WHERE item_revenue > 0
    WINDOW best AS (ORDER BY item_revenue DESC, product_id)
)
SELECT product_id, item_revenue, revenue_rank, so_far / overall AS cumulative_share, CASE
    WHEN revenue_rank IS NULL THEN 'D'
    WHEN (so_far - item_revenue) * 100 < overall * 80 THEN 'A'
    WHEN (so_far - item_revenue) * 100 < overall * 95 THEN 'B'
    ELSE 'C' END AS abc_class
FROM sold LEFT JOIN ranked USING (product_id)
"""

MART_SELLER_PERFORMANCE = f"""
SELECT seller_id, count(*) AS n_items_sold, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(item_price), 0) AS item_revenue, rank() OVER (ORDER BY item_revenue DESC) AS revenue_rank,
       count(DISTINCT order_id) FILTER (order_delivered_carrier_ts > shipping_limit_ts) AS n_late_dispatch,
       count(DISTINCT order_id) FILTER (is_late_delivery) AS n_late_delivery
FROM ({DELIVERED_LINES})
WHERE seller_id IS NOT NULL
GROUP BY seller_id
"""

ORDER_FULFILMENT_FUNNEL = f"""
SELECT order_month, count(*) AS n_orders,
       count(coalesce(order_delivered_customer_ts, order_delivered_carrier_ts, order_approved_ts)) AS n_approved,
       count(coalesce(order_delivered_customer_ts, order_delivered_carrier_ts)) AS n_shipped,
       count(order_delivered_customer_ts) AS n_delivered,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS n_lost,
       n_delivered / n_orders AS delivered_share
FROM ({ORDERS})
GROUP BY order_month
"""

DELIVERY_STAGE_PERCENTILES = f"""
WITH spans AS (
    SELECT customer_state, unnest(['approval', 'handling', 'transit', 'total']) AS stage, epoch_us(unnest([
        order_approved_ts - order_purchase_ts,
        order_delivered_carrier_ts - order_approved_ts,
        order_delivered_customer_ts - order_delivered_carrier_ts,
        order_delivered_customer_ts - order_purchase_ts
    ])) / 3600e6 AS duration
    FROM ({DELIVERED_ORDERS})
)
SELECT customer_state, stage, count(*) AS n_orders, quantile_cont(duration, 0.5) AS p50_hours,
       quantile_cont(duration, 0.9) AS p90_hours, quantile_cont(duration, 0.99) AS p99_hours
FROM spans
WHERE duration >= 0
GROUP BY ALL
"""

OPEN_ORDER_BACKLOG = f"""
SELECT date_day, customer_state, count(*) AS n_open,
       count(*) FILTER (order_estimated_delivery_ts::date < date_day) AS n_overdue
FROM ({ORDERS}) JOIN ({PURCHASE_DAYS})
    ON order_purchase_ts::date <= date_day AND coalesce(order_delivered_customer_ts::date, 'infinity') > date_day
WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
   OR (order_status = 'delivered' AND order_delivered_customer_ts IS NOT NULL)
GROUP BY ALL
"""

_ORDER_SCORES = """
SELECT order_id, first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_score) AS score
FROM raw_reviews
WHERE review_score BETWEEN 1 AND 5
GROUP BY order_id
"""

MART_CUSTOMER_SATISFACTION = f"""
SELECT dimension, member, count(*) AS n_orders, avg(score) AS avg_review_score,
       avg((score <= 2)::int) AS low_score_share
FROM (
    SELECT DISTINCT order_id, score, unnest(['category', 'seller']) AS dimension,
           unnest([category, seller_id]) AS member
    FROM ({DELIVERED_LINES}) JOIN ({_ORDER_SCORES}) USING (order_id)
)
WHERE member IS NOT NULL
GROUP BY ALL
"""

REVIEW_SCORE_BY_DELAY = f"""
SELECT customer_state, CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_the_day' WHEN delay < 4 THEN 'late_1_3'
                            WHEN delay < 8 THEN 'late_4_7' ELSE 'late_8_plus' END AS delay_band,
       count(*) AS n_orders, count(score) AS n_scored, avg(score) AS avg_review_score
FROM (
    SELECT *, order_delivered_customer_ts::date - order_estimated_delivery_ts::date AS delay FROM ({DELIVERED_ORDERS})
) LEFT JOIN ({_ORDER_SCORES}) USING (order_id)
WHERE delay IS NOT NULL
GROUP BY ALL
"""

_BASKETS = """
SELECT *, count(*) OVER (PARTITION BY product_id) AS n_baskets
FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL)
"""

PRODUCT_PAIR_AFFINITY = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n_baskets AS n_a, b.n_baskets AS n_b,
       n_both / n_a AS confidence_a_to_b, n_both / n_b AS confidence_b_to_a,
       n_both * (SELECT count(DISTINCT order_id) FROM ({_BASKETS})) / (n_a * n_b) AS lift
FROM ({_BASKETS}) AS a JOIN ({_BASKETS}) AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b HAVING n_both >= 3
"""

CATEGORY_FREQUENT_ITEMSETS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category, count(DISTINCT order_id) OVER () AS n_all FROM ({LINES})
), frequent AS (
    SELECT DISTINCT order_id, []::varchar[] AS names, n_all AS n_baskets, n_all FROM members
    UNION ALL
    SELECT order_id, names || [category], count(*) OVER (PARTITION BY names, category) AS n, n_all
    FROM frequent JOIN members USING (order_id, n_all)
    WHERE len(names) = 0 OR category > names[-1]
    QUALIFY n >= 3 AND n * 500 >= n_all
)
SELECT DISTINCT array_to_string(names, '|') AS itemset, len(names)::int AS set_size, n_baskets,
       n_baskets / n_all AS support
FROM frequent
WHERE set_size > 0
"""
