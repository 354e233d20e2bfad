"""DuckDB reference SQL for testing the freight model, the only model with an exact expected result."""

from __future__ import annotations

from orderloom.models.plain_sql import DELIVERED_LINES

FREIGHT_TARIFFS = f"""
SELECT customer_state, count(*) AS n_lines,
       if(min(kg) < max(kg), regr_intercept(freight, kg), NULL) AS base_fee,
       if(min(kg) < max(kg), regr_slope(freight, kg), NULL) AS rate_per_kg,
       if(min(kg) < max(kg) AND min(freight) < max(freight), regr_r2(freight, kg), NULL) AS r_squared
FROM (
    SELECT customer_state, freight_value::double AS freight, product_weight_g / 1000 AS kg
    FROM ({DELIVERED_LINES}) JOIN raw_products USING (product_id)
    WHERE freight > 0 AND kg > 0
)
GROUP BY customer_state
"""
