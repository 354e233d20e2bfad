"""Example business rule tests that a team can run alongside or instead of the standard data tests."""

from __future__ import annotations

from orderloom.quality.data_tests import (
    WARN,
    accepted_values,
    not_null,
    relationship,
    sql_test,
    unique,
)

PAYMENT_TYPES = ("credit_card", "bank_slip", "debit_card", "wallet", "voucher")

BUSINESS_RULE_TESTS = (
    unique(
        "stg_order_items", "order_id, order_item_id", name="line_key", severity=WARN
    ),
    accepted_values(
        "stg_payments",
        "primary_payment_type",
        PAYMENT_TYPES,
        name="payment_type",
        severity=WARN,
    ),
    relationship(
        "stg_orders",
        "customer_id",
        to="stg_customers",
        name="order_customer",
        severity=WARN,
    ),
    sql_test(
        "fct_order_items",
        "delivery_order",
        "SELECT * FROM {fct_order_items} WHERE delivery_days < 0",
        WARN,
    ),
    not_null("dim_products", "product_weight_g", name="product_weight"),
    not_null("mart_category_performance", "total_revenue", name="category_revenue"),
    sql_test(
        "mart_delivery_performance",
        "late_pct_range",
        "SELECT * FROM {mart_delivery_performance} WHERE pct_late_deliveries NOT BETWEEN 0 AND 100",
    ),
)
