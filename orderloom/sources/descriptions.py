"""Descriptions of the grain of each raw table and model, published as table comments in the catalog."""

DESCRIPTIONS = {
    "raw.raw_orders": "An order as the shop sent it. Overlapping extracts can bring an order more than once.",
    "raw.raw_order_items": "One unit sold as the shop sent it, with its seller, price and freight.",
    "raw.raw_customers": "An account as the shop sent it. Every order opens one, so a person can have many.",
    "raw.raw_products": "A catalog entry as the shop sent it, with its category in the local language.",
    "raw.raw_payments": "One payment towards an order. An order can have several, even equal ones.",
    "raw.raw_category_translation": "A category name in the local language with its English name.",
    "staging.stg_orders": "A raw order row with typed, renamed lifecycle times. Repeats are still there.",
    "staging.stg_order_items": "A raw order line with exact amounts and a typed dispatch deadline.",
    "staging.stg_customers": "An account with the person behind it and its state in upper case.",
    "staging.stg_products": "A product with its category in English, else in the local language, else 'unknown'.",
    "staging.stg_payments": "A paid order with its total, its most installments and the type of its largest payment.",
    "marts.dim_customers": "A person, placed where most of their accounts are, with the number of those accounts.",
    "marts.dim_products": "A product, sold or not, with its category and its measures.",
    "marts.dim_date": "A calendar day between the first purchase and the last.",
    "marts.fct_order_items": "An order line with its order, buyer and delivery. The order's payment repeats per line.",
    "marts.mart_monthly_revenue": "A purchase month with its delivered orders and their revenue, freight included.",
    "marts.mart_category_performance": "A category with its delivered items, orders and revenue, freight left out.",
    "marts.mart_delivery_performance": "A customer state with the mean days to delivery and the share of late orders.",
}
