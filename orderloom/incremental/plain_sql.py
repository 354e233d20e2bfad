"""DuckDB reference queries that fully recompute the incremental jobs' expected results for the tests."""

from __future__ import annotations

from orderloom.ingest.plain_sql import typed_records_sql
from orderloom.models.plain_sql import (
    FCT_ORDER_ITEMS,
    MART_MONTHLY_REVENUE,
    ORDERS,
    over,
)
from orderloom.sources.schemas import EXTRACTS

LATEST_CHANGES = """
FROM raw_order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

ORDERS_CHANGE_MERGE = f"""
SELECT DISTINCT * FROM raw_orders ANTI JOIN raw_order_changes USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted), change_id AS last_change_id
FROM ({LATEST_CHANGES})
WHERE NOT is_deleted
"""

ORDERS_CHANGE_IMPACT = f"""
WITH snapshot AS (SELECT DISTINCT COLUMNS(*)::varchar FROM raw_orders),
     merged AS (SELECT COLUMNS(* EXCLUDE (last_change_id))::varchar FROM ({ORDERS_CHANGE_MERGE})),
     earlier AS (FROM snapshot UNPIVOT INCLUDE NULLS (was FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))),
     later AS (FROM merged UNPIVOT INCLUDE NULLS (became FOR column_name IN (COLUMNS(* EXCLUDE (order_id)))))
SELECT column_name, count(*) FILTER (fate = 'added') AS n_added, count(*) FILTER (fate = 'removed') AS n_removed,
       count(*) FILTER (fate = 'filled') AS n_filled, count(*) FILTER (fate = 'emptied') AS n_emptied,
       count(*) FILTER (fate = 'changed') AS n_changed, count(*) FILTER (fate = 'same') AS n_same
FROM (SELECT unnest({EXTRACTS["orders"].names[1:]}) AS column_name) LEFT JOIN (
    SELECT column_name, CASE
        WHEN earlier.order_id IS NULL THEN 'added' WHEN later.order_id IS NULL THEN 'removed'
        WHEN was IS NOT DISTINCT FROM became THEN 'same'
        WHEN was IS NULL THEN 'filled' WHEN became IS NULL THEN 'emptied' ELSE 'changed' END AS fate
    FROM earlier FULL JOIN later USING (order_id, column_name)
) USING (column_name)
GROUP BY column_name
"""

FCT_ORDER_ITEMS_INCREMENTAL = over(FCT_ORDER_ITEMS, raw_orders=ORDERS_CHANGE_MERGE)

MART_MONTHLY_REVENUE_INCREMENTAL = f"""
SELECT coalesce(earlier.order_month, later.order_month) AS order_month,
       coalesce(earlier.n_orders, 0) AS n_orders_before, earlier.total_revenue AS total_revenue_before,
       coalesce(later.n_orders, 0) AS n_orders, later.total_revenue,
       earlier.n_orders IS DISTINCT FROM later.n_orders
           OR earlier.total_revenue IS DISTINCT FROM later.total_revenue AS is_restated
FROM ({over(MART_MONTHLY_REVENUE, raw_orders="SELECT DISTINCT * FROM raw_orders")}) AS earlier
FULL JOIN ({over(MART_MONTHLY_REVENUE, raw_orders=ORDERS_CHANGE_MERGE)}) AS later
    ON earlier.order_month IS NOT DISTINCT FROM later.order_month
"""

ORDER_STATUS_HISTORY = """
WITH states AS (
    SELECT DISTINCT order_id, NULL::timestamp AS valid_from, false AS is_deleted, order_status FROM raw_orders
    UNION ALL
    SELECT order_id, changed_at, is_deleted, if(is_deleted, NULL, order_status) FROM raw_order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
    FROM states
    WINDOW life AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
    QUALIFY lag(is_deleted) OVER life IS DISTINCT FROM is_deleted
         OR lag(order_status) OVER life IS DISTINCT FROM order_status
), runs AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM starts
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)::int AS version,
       order_status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs
WHERE NOT is_deleted
"""

DIM_CUSTOMERS_HISTORY = f"""
WITH purchases AS (
    FROM ({ORDERS})
    WHERE customer_unique_id IS NOT NULL AND order_purchase_ts IS NOT NULL
    QUALIFY order_id = max(order_id) OVER (PARTITION BY customer_unique_id, order_purchase_ts)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_ts)
        - row_number() OVER (PARTITION BY customer_unique_id, customer_state, customer_city ORDER BY order_purchase_ts)
        AS stay
    FROM purchases
)
SELECT customer_unique_id, row_number() OVER life::int AS version, customer_state, customer_city,
       min(order_purchase_ts) AS valid_from, lead(min(order_purchase_ts)) OVER life AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS n_orders
FROM numbered
GROUP BY customer_unique_id, customer_state, customer_city, stay
WINDOW life AS (PARTITION BY customer_unique_id ORDER BY min(order_purchase_ts))
"""

LANDED_CUSTOMERS_UPSERT = f"""
WITH winners AS (
    SELECT COLUMNS('customer_.*') FROM ({typed_records_sql("customers")})
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC, record_no DESC) = 1
), changed AS (FROM winners EXCEPT FROM raw_customers)
SELECT *, if(customer_id IN (SELECT customer_id FROM raw_customers), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM raw_customers ANTI JOIN changed USING (customer_id)
"""
