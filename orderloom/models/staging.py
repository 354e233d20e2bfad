"""The staging layer, which renames and casts raw columns without filtering any rows.

These five models are written in SQL because catalog views must be defined as SQL text. Jobs that run
without a warehouse apply the same queries to DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.inputs import read_input
from orderloom.sources.warehouse import Warehouse

UNKNOWN_CATEGORY = "unknown"


@dataclass(frozen=True)
class StagingView:
    """A SQL query template with a ``{placeholder}`` for each raw table it reads."""

    name: str
    query: str

    @property
    def sources(self) -> tuple[str, ...]:
        """Names of the raw tables that the view reads."""
        return tuple(table for _, table, _, _ in Formatter().parse(self.query) if table)

    def over(self, *source_dfs: DataFrame) -> DataFrame:
        """Apply the view's query to the given DataFrames, passed in the same order as ``sources``."""
        return source_dfs[0].sparkSession.sql(
            self.query, **dict(zip(self.sources, source_dfs, strict=True))
        )

    def stored(self, warehouse: Warehouse, schema: str = "raw") -> DataFrame:
        """Apply the view's query to the tables in the given warehouse schema."""
        return self.over(
            *(warehouse.read(f"{schema}.{table}") for table in self.sources)
        )

    def publish(self, warehouse: Warehouse, schema: str = "raw") -> DataFrame:
        """Create or replace the view in the staging schema and return it as a DataFrame."""
        catalog_names = {
            table: warehouse.table(f"{schema}.{table}").publish()
            for table in self.sources
        }
        entry = warehouse.catalog_entry(f"staging.{self.name}")
        entry.publish_view(self.query.format(**catalog_names))
        return warehouse.spark.table(entry.name)


# Maps the five raw order timestamp columns to their staging names.
ORDER_TIMESTAMPS = {
    "order_purchase_timestamp": "order_purchase_ts",
    "order_approved_at": "order_approved_ts",
    "order_delivered_carrier_date": "order_delivered_carrier_ts",
    "order_delivered_customer_date": "order_delivered_customer_ts",
    "order_estimated_delivery_date": "order_estimated_delivery_ts",
}
_TIMESTAMP_COLUMNS = ", ".join(
    f"{raw_col}::timestamp_ntz AS {staged_col}"
    for raw_col, staged_col in ORDER_TIMESTAMPS.items()
)

ORDERS = StagingView(
    "stg_orders",
    f"SELECT order_id, customer_id, order_status, {_TIMESTAMP_COLUMNS} FROM {{raw_orders}}",
)

ORDER_ITEMS = StagingView(
    "stg_order_items",
    """
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date::timestamp_ntz AS shipping_limit_ts,
           price::decimal(10,2) AS item_price, freight_value::decimal(10,2) AS freight_value
    FROM {raw_order_items}
    """,
)

CUSTOMERS = StagingView(
    "stg_customers",
    """
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
           upper(customer_state) AS customer_state
    FROM {raw_customers}
    """,
)

# Categories without an English translation fall back to their original name.
PRODUCTS = StagingView(
    "stg_products",
    f"""
    SELECT product_id, product_category_name,
           coalesce(product_category_name_english, product_category_name, '{UNKNOWN_CATEGORY}') AS category_english,
           product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM {{raw_products}} LEFT JOIN {{raw_category_translation}} USING (product_category_name)
    """,
)

# One row per order, so that joining payments to lines never causes fan-out. The primary type is that of the
# largest single payment; comparing (value, type) structs breaks ties deterministically.
PAYMENTS = StagingView(
    "stg_payments",
    """
    SELECT order_id, sum(payment_value) AS total_payment_value, max(payment_installments) AS max_installments,
           count(*) AS payment_row_count,
           max(if(payment_value IS NULL OR payment_type IS NULL, NULL, struct(payment_value, payment_type)))
               .payment_type AS primary_payment_type
    FROM {raw_payments}
    GROUP BY order_id
    """,
)

VIEWS = {
    view.name: view for view in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS, PAYMENTS)
}


class StagingModels:
    """Staging models backed by a directory of raw tables. Tables are loaded lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table)

    def view(self, view: StagingView) -> DataFrame:
        return view.over(*map(self.raw, view.sources))

    @cached_property
    def orders(self) -> DataFrame:
        return self.view(ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.view(ORDER_ITEMS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.view(CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.view(PRODUCTS)

    @cached_property
    def payments(self) -> DataFrame:
        return self.view(PAYMENTS)
