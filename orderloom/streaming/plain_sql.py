"""DuckDB reference queries for testing each stream's output after all input has been processed."""

from __future__ import annotations

from orderloom.incremental.plain_sql import LATEST_CHANGES
from orderloom.ingest.plain_sql import VALIDATED_RECORDS
from orderloom.models.plain_sql import DELIVERED_ORDERS, ORDERS, STG_CUSTOMERS
from orderloom.quality.plain_sql import IS_ACCEPTED

LOAD_PROGRESS = f"""
SELECT extract_name, landed_at::date AS landed_day, count(DISTINCT file_name) AS n_files,
       count(*) - count(reject_reason) AS n_loaded, count(reject_reason) AS n_rejected
FROM ({VALIDATED_RECORDS})
GROUP BY ALL
"""

ORDER_STATES = f"""
SELECT order_id, change_id AS last_change_id, changed_at AS last_changed_at, is_deleted,
       if(is_deleted, NULL, order_status) AS order_status,
       if(is_deleted, NULL, order_delivered_customer_date) AS order_delivered_customer_ts,
       first_changed_at, n_changes
FROM ({LATEST_CHANGES}) JOIN (
    SELECT order_id, min(changed_at) AS first_changed_at, count(DISTINCT change_id) AS n_changes
    FROM raw_order_changes GROUP BY ALL
) USING (order_id)
"""

HOURLY_STATUS_COUNTS = """
SELECT date_trunc('hour', changed_at) AS window_start, is_deleted, if(is_deleted, NULL, order_status) AS order_status,
       count(*) AS n_changes, count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late_arrivals
FROM (SELECT DISTINCT * FROM raw_order_changes)
GROUP BY ALL
"""

LATE_DELIVERY_ALERTS = f"""
SELECT order_id, change_id, CASE
           WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'delivered_late'
           WHEN order_delivered_customer_date IS NULL AND changed_at > order_estimated_delivery_date
                AND order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped') THEN 'overdue'
       END AS alert_kind,
       changed_at AS alerted_at, order_estimated_delivery_date AS order_estimated_delivery_ts, customer_state
FROM raw_order_changes LEFT JOIN ({STG_CUSTOMERS}) USING (customer_id)
WHERE NOT is_deleted AND alert_kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1
"""

DELIVERY_REVIEWS = f"""
SELECT DISTINCT order_id, review_id, review_answer_timestamp AS answered_ts, review_score,
       order_delivered_customer_ts AS delivered_ts, is_late_delivery
FROM ({DELIVERED_ORDERS}) JOIN raw_reviews USING (order_id)
WHERE answered_ts BETWEEN delivered_ts AND delivered_ts + INTERVAL 168 HOUR
"""

CHANGE_QUALITY_BY_DAY = f"""
SELECT received_at::date AS received_day, count(*) AS n_rows, count(*) FILTER (is_deleted) AS n_deletes,
       count(*) FILTER (NOT is_deleted AND order_status IS NULL) AS n_null_status,
       count(*) FILTER (NOT is_deleted AND NOT {IS_ACCEPTED}) AS n_bad_status,
       count(*) FILTER (NOT is_deleted AND order_status = 'delivered' AND order_delivered_customer_date IS NULL)
           AS n_delivered_without_date,
       CASE WHEN n_null_status + n_bad_status > 0 THEN 'error' WHEN n_delivered_without_date > 0 THEN 'warn'
            ELSE 'pass' END AS status
FROM raw_order_changes
GROUP BY received_day
"""

CHECKOUT_SESSIONS = f"""
WITH gaps AS (
    SELECT customer_unique_id, order_purchase_ts AS ts,
           lag(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts) < ts - INTERVAL 60 MINUTE AS after_pause
    FROM ({ORDERS})
    WHERE customer_unique_id IS NOT NULL AND ts IS NOT NULL
)
SELECT customer_unique_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_orders
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_unique_id ORDER BY ts) AS pauses FROM gaps)
GROUP BY customer_unique_id, pauses
"""
