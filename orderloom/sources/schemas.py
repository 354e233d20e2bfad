"""Schemas of the input tables.

Explicit schemas keep zip codes as strings and amounts as exact decimals, and avoid a schema inference pass.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
AMOUNT = DecimalType(10, 2)
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_ATTRIBUTES = {
    "customer_id": TEXT,
    "order_status": TEXT,
    "order_purchase_timestamp": TIME,
    "order_approved_at": TIME,
    "order_delivered_carrier_date": TIME,
    "order_delivered_customer_date": TIME,
    "order_estimated_delivery_date": TIME,
}

# The six extracts the warehouse is built from. Extract ``name`` is loaded into table ``raw_<name>``.
EXTRACTS = {
    "orders": _build_schema(order_id=TEXT, **_ORDER_ATTRIBUTES),
    "order_items": _build_schema(
        order_id=TEXT,
        order_item_id=BIGINT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "payments": _build_schema(
        order_id=TEXT, payment_type=TEXT, payment_installments=INT, payment_value=AMOUNT
    ),
    "category_translation": _build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

RAW_TABLES = {f"raw_{name}": schema for name, schema in EXTRACTS.items()}

INPUT_TABLES = {
    **RAW_TABLES,
    "raw_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "raw_order_changes": _build_schema(
        change_id=BIGINT,
        order_id=TEXT,
        changed_at=TIME,
        received_at=TIME,
        is_deleted=BooleanType(),
        **_ORDER_ATTRIBUTES,
    ),
    "landed_records": _build_schema(
        file_name=TEXT,
        record_no=BIGINT,
        extract_name=TEXT,
        landed_at=TIME,
        record_text=TEXT,
    ),
}
