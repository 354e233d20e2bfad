"""Load landed CSV records into the six raw tables, as a full refresh or incrementally by file or record.

All jobs loading a warehouse share one load ID sequence. A load writes to each raw table using its ID as the batch ID,
then commits by writing to the loaded-files or loaded-records audit log. If it fails before committing,
the next load reuses the ID and overwrites any partial output, so no record is loaded twice. Only a full refresh
removes previously loaded rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.ingest.extracts import (
    ROW_COUNTS_TABLE,
    raw_table_name,
    record_row_counts,
)
from orderloom.ingest.records import (
    BAD_VALUE,
    MALFORMED,
    LINEAGE_COLUMNS,
    REJECTS_TABLE,
    REJECT_COLUMNS,
    is_header,
    is_rejected,
    parse_records,
)
from orderloom.operators.frames import time_range_filter
from orderloom.operators.joins import null_safe_join
from orderloom.sources.schemas import EXTRACTS
from orderloom.sources.tables import UNPARTITIONED_KEY
from orderloom.sources.warehouse import Warehouse

LOADED_FILES_TABLE = "audit.loaded_files"
LOADED_RECORDS_TABLE = "audit.loaded_records"
FILE_KEY = ["file_name", "extract_name"]
RECORD_KEY = ["file_name", "record_no"]


def load_landed_records(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Overwrite the raw tables with all landed records. Return the loaded-files log, with one row of counts per file."""
    return close_full_load(warehouse, replace_raw_tables(warehouse, landed))


def replace_raw_tables(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Fully repopulate the raw tables as the first phase of a full load, and return the parsed records."""
    file_log = warehouse.table(LOADED_FILES_TABLE)
    record_log = warehouse.table(LOADED_RECORDS_TABLE)
    if any(warehouse.table(raw_table_name(name)).exists() for name in EXTRACTS):
        # Block appends until this load finishes, since the tables may hold a mix of old and new data.
        file_log.replace(
            _summarize_by_file(parse_records(landed), 0).limit(0), is_replacing=True
        )
    if record_log.exists():
        record_log.take_batch(0, None, record_log.current().schema, replacing=True)
    return _parse_and_write_records(warehouse, landed.distinct(), None)


def close_full_load(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Commit a full load to the loaded-files log, record each raw table's row count and return the log."""
    file_log = warehouse.table(LOADED_FILES_TABLE)
    version = file_log.write(_summarize_by_file(parsed, 0))
    file_counts = file_log.take_batch(
        0, version.folders[UNPARTITIONED_KEY], version.schema, replacing=True
    ).read()

    def build_row_count_expr(name: str) -> Column:
        n_rows = F.sum(when(col("extract_name") == name, col("n_loaded")))
        return struct(
            lit(f"raw_{name}").alias("table_name"),
            coalesce(n_rows, lit(0)).alias("n_rows"),
        )

    table_counts = file_counts.coalesce(1).agg(
        array(*map(build_row_count_expr, EXTRACTS)).alias("tables")
    )
    warehouse.table(ROW_COUNTS_TABLE).replace(table_counts.select(inline("tables")))
    return file_counts


def load_new_files(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Append files not yet in the loaded-files log and return the log. This is a no-op if there are no new files.

    Each file is loaded atomically into a single table.
    """
    file_log = warehouse.table(LOADED_FILES_TABLE)
    load_id = get_next_load_id(warehouse)
    new_records = get_new_records(warehouse, landed)
    if file_log.exists() and new_records.isEmpty():
        return file_log.read()
    parsed = _parse_and_write_records(warehouse, new_records, load_id)
    record_row_counts(warehouse)
    return file_log.append(_summarize_by_file(parsed, load_id), load_id).read()


def load_new_records(warehouse: Warehouse, landed: DataFrame) -> None:
    """Append records that have not been loaded yet, even if their files are incomplete."""
    load_id = get_next_load_id(warehouse)
    mark_records_loaded(
        warehouse,
        _parse_and_write_records(
            warehouse, get_new_records(warehouse, landed.filter(~is_header())), load_id
        ),
        load_id,
    )


def get_next_load_id(warehouse: Warehouse) -> int:
    """Return the last committed load ID plus one, or 0 for the first load."""
    logs = [
        table.current()
        for table in map(warehouse.table, (LOADED_FILES_TABLE, LOADED_RECORDS_TABLE))
        if table.exists()
    ]
    if any(log.notes.get("is_replacing") for log in logs):
        raise RuntimeError(
            f"A full load of {warehouse.root} stopped midway. Run it again before appending."
        )
    return 1 + max(
        (int(load_id) for log in logs for load_id in log.folders), default=-1
    )


def get_new_records(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Return the distinct records not covered by the loaded-records or loaded-files log."""
    file_log = warehouse.table(LOADED_FILES_TABLE)
    record_log = warehouse.table(LOADED_RECORDS_TABLE)
    if file_log.exists():
        landed = landed.join(file_log.read(), FILE_KEY, "left_anti")
    if not record_log.exists():
        return landed.distinct()
    return landed.distinct().join(
        record_log.read().filter(time_range_filter(landed, "landed_at")),
        RECORD_KEY,
        "left_anti",
    )


def mark_records_loaded(warehouse: Warehouse, parsed: DataFrame, load_id: int) -> None:
    """Commit a record-level load by appending to the loaded-records log."""
    warehouse.table(LOADED_RECORDS_TABLE).append(
        parsed.select(*LINEAGE_COLUMNS, "reject_reason"), load_id
    )


def files_landed_before(landed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return all records from files whose first record landed before ``cutoff``."""
    file_keys = (
        landed.filter(col("landed_at") < timestamp_ntz_literal(cutoff))
        .select(FILE_KEY)
        .distinct()
    )
    return null_safe_join(landed, file_keys, FILE_KEY, "left_semi")


def _parse_and_write_records(
    warehouse: Warehouse, records: DataFrame, batch_id: int | None
) -> DataFrame:
    """Parse deduplicated records, route them to the raw or quarantine tables and return the parsed records."""
    destination = (
        when(is_header(), "headers")
        .when(is_rejected(), REJECTS_TABLE)
        .otherwise(concat(lit(raw_table_name("")), "extract_name"))
    )
    table_columns = {
        raw_table_name(name): schema.names for name, schema in EXTRACTS.items()
    } | {REJECTS_TABLE: REJECT_COLUMNS}
    return warehouse.distribute(
        parse_records(records), destination, table_columns, batch_id
    )


def _summarize_by_file(parsed: DataFrame, load_id: int) -> DataFrame:
    is_data_row = ~is_header()
    reject_reason = col("reject_reason")
    return parsed.groupBy(FILE_KEY).agg(
        count_if(is_data_row).alias("n_records"),
        count_if(is_data_row & reject_reason.isNull()).alias("n_loaded"),
        count_if(is_data_row & (reject_reason == MALFORMED)).alias("n_malformed"),
        count_if(is_data_row & (reject_reason == BAD_VALUE)).alias("n_bad_value"),
        lit(load_id).alias("load_id"),
    )
