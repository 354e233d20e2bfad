"""Valid order statuses. Matching is exact and case-sensitive, so ``'Delivered'`` is not valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

DELIVERED = "delivered"
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
LOST_STATUSES = ("canceled", "unavailable")
ACCEPTED_STATUSES = (*OPEN_STATUSES, DELIVERED, *LOST_STATUSES)


def filter_delivered(df: DataFrame) -> DataFrame:
    """Keep rows for delivered orders, the only ones that count toward revenue."""
    return df.filter(col("order_status") == DELIVERED)
