"""Ingestion jobs that load the ``landed_records`` table in ``data_dir`` into a new warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace, when

from orderloom.ingest import extracts, inference, landed, records
from orderloom.models.staging import ORDER_TIMESTAMPS
from orderloom.sources.inputs import read_input
from orderloom.sources.warehouse import Warehouse


def landed_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into the six raw tables, quarantine invalid records and return counts per file."""
    file_log = landed.load_landed_records(
        Warehouse.fresh(spark), read_input(spark, data_dir, "landed_records")
    )
    return file_log.filter(col("n_records") > 0).drop("load_id")


def landed_files_load_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 3, 10)
) -> DataFrame:
    """Simulate a restart: load the files landed before ``stop_at``, then resume using only persisted state.

    Return file and row counts per extract, including how many the second run skipped as already loaded.
    """
    landed_records = read_input(spark, data_dir, "landed_records")
    warehouse = Warehouse.fresh(spark)
    landed.load_new_files(
        warehouse, landed.files_landed_before(landed_records, stop_at)
    )

    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.schema_prefix)
    in_first_run = col("load_id") == 0
    load_stats = (
        landed.load_new_files(reopened_warehouse, landed_records)
        .groupBy("extract_name")
        .agg(
            count("*").alias("n_files"),
            count_if(in_first_run).alias("n_files_skipped"),
            F.sum(when(in_first_run, col("n_loaded"))).alias("n_rows_first_run"),
        )
    )
    row_counts = reopened_warehouse.read(extracts.ROW_COUNTS_TABLE)
    row_counts = row_counts.select(
        regexp_replace("table_name", "^raw_", "").alias("extract_name"), "n_rows"
    )
    return (
        row_counts.join(load_stats, "extract_name", "left")
        .select(*load_stats.columns, "n_rows")
        .fillna(0)
    )


def landed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types from its records."""
    return inference.infer_column_types(read_input(spark, data_dir, "landed_records"))


def landed_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid landed orders as typed staging rows, quarantine invalid records and return both."""
    orders = records.parse_extract_records(
        read_input(spark, data_dir, "landed_records"), "orders"
    )
    columns = [
        "file_name",
        "record_no",
        "order_id",
        "customer_id",
        "order_status",
        *ORDER_TIMESTAMPS.values(),
    ]
    written = Warehouse.fresh(spark).distribute(
        orders.withColumnsRenamed(ORDER_TIMESTAMPS),
        when(records.is_rejected(), records.REJECTS_TABLE).otherwise(
            "staging.landed_orders"
        ),
        {
            "staging.landed_orders": columns,
            records.REJECTS_TABLE: records.REJECT_COLUMNS,
        },
    )
    return written.select(*columns, "reject_reason")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six Parquet tables in the raw schema without copying them, and record their row counts."""
    return extracts.record_row_counts(Warehouse.fresh(spark).link_raw_tables(data_dir))
