"""Reference DuckDB queries that define the expected report output in tests."""

from __future__ import annotations

from orderloom.models.plain_sql import (
    DIM_CUSTOMERS,
    MART_CATEGORY_PERFORMANCE,
    MART_DELIVERY_PERFORMANCE,
    MART_MONTHLY_REVENUE,
    rounded_ratio_sql,
)

FEED_MONTHLY_REVENUE = f"""
SELECT row_number() OVER (ORDER BY order_month NULLS LAST)::int AS sort_position,
       order_month, total_revenue::double AS total_revenue, n_orders, avg_order_value::double AS avg_order_value
FROM ({MART_MONTHLY_REVENUE})
"""

TOP_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category)::int AS sort_position,
       * REPLACE (total_revenue::double AS total_revenue, avg_item_price::double AS avg_item_price)
FROM ({MART_CATEGORY_PERFORMANCE})
QUALIFY sort_position <= 10
"""

FEED_DELIVERY_BY_STATE = f"""
SELECT row_number() OVER (ORDER BY n_orders DESC, customer_state NULLS LAST)::int AS sort_position,
       * REPLACE (avg_delivery_days::double AS avg_delivery_days, pct_late_deliveries::double AS pct_late_deliveries)
FROM ({MART_DELIVERY_PERFORMANCE})
"""

DASHBOARD_KPIS = f"""
SELECT sum(total_revenue)::double AS total_revenue, coalesce(sum(n_orders), 0)::bigint AS total_orders,
       (SELECT count(*) FROM ({DIM_CUSTOMERS})) AS n_customers,
       (SELECT {rounded_ratio_sql("sum(pct_late_deliveries)", "count(*)", 2)}::double
        FROM ({MART_DELIVERY_PERFORMANCE})) AS avg_pct_late
FROM ({MART_MONTHLY_REVENUE})
"""

# Average order value rounds half-even: add a cent if the remainder exceeds half, or equals half and the cents are odd.
HEADLINE_METRICS = f"""
WITH months AS (
    SELECT sum(total_revenue) AS revenue, sum(n_orders) AS n, count(*) AS n_months_of_data,
           abs(revenue * 100)::hugeint // n AS cents, abs(revenue * 100)::hugeint % n AS remainder
    FROM ({MART_MONTHLY_REVENUE})
), states AS (
    SELECT {rounded_ratio_sql("sum(avg_delivery_days * n_orders)", "sum(n_orders)", 2)}::double AS days,
           {rounded_ratio_sql("sum(pct_late_deliveries * n_orders)", "sum(n_orders)", 2)}::double AS late
    FROM ({MART_DELIVERY_PERFORMANCE})
), best AS (FROM ({TOP_CATEGORIES}) WHERE sort_position = 1)
SELECT revenue::double AS total_revenue, coalesce(n, 0)::bigint AS total_delivered_orders,
       sign(revenue) * (cents + (2 * remainder + cents % 2 > n)::int) / 100 AS average_order_value,
       (SELECT category FROM best) AS top_category_by_revenue,
       (SELECT best.total_revenue FROM best) AS top_category_revenue,
       (SELECT days FROM states) AS weighted_avg_delivery_days,
       (SELECT late FROM states) AS weighted_pct_late_deliveries,
       n_months_of_data,
       (SELECT count(*) FROM ({MART_CATEGORY_PERFORMANCE})) AS n_categories,
       (SELECT count(*) FROM ({DIM_CUSTOMERS})) AS n_unique_customers
FROM months
"""
