"""What the loads must return, as plain DuckDB SQL for the tests."""

from __future__ import annotations

from pyspark.sql.types import StructField

from orderloom.sources.schemas import EXTRACTS, RAW_TABLES

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'

# Distinct records with their unquoted fields, which are null as a whole if the quoting is broken.
_SPLIT_RECORDS = f"""
SELECT DISTINCT *, CASE WHEN regexp_full_match(record_text, '{_FIELD}(,{_FIELD})*') THEN [
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(record_text || ',', '{_FIELD},', 1)
] END AS fields
FROM landed_records
"""

# For each column type: its name in DuckDB, and the condition that a text ``{0}`` has its form.
_INTEGER_CHECK = r"regexp_full_match({0}, '-?\d{{1,9}}')"
_TIMESTAMP_CHECK = "coalesce(strftime(try_cast({0} AS timestamp), '%Y-%m-%d %H:%M:%S') = {0} AND {0} >= '0001', false)"
_TYPES = {
    "string": ("varchar", "true"),
    "int": ("int", _INTEGER_CHECK),
    "bigint": ("bigint", _INTEGER_CHECK),
    "decimal(10,2)": (
        "decimal(10,2)",
        r"regexp_full_match({0}, '-?\d{{1,8}}(\.\d\d?)?')",
    ),
    "timestamp_ntz": ("timestamp", f"length({{0}}) = 19 AND {_TIMESTAMP_CHECK}"),
}


def _type_check_sql(place: int, column: StructField) -> str:
    _, has_form = _TYPES[column.dataType.simpleString()]
    return f"(fields[{place}] IS NULL OR {has_form.format(f'fields[{place}]')})"


def _cast_field_sql(place: int, column: StructField) -> str:
    type_name, _ = _TYPES[column.dataType.simpleString()]
    return f"try_cast(fields[{place}] AS {type_name}) AS {column.name}"


def _reject_reason_sql(extract: str) -> str:
    all_fit = " AND ".join(
        _type_check_sql(*field) for field in enumerate(EXTRACTS[extract], 1)
    )
    is_complete = (
        f"extract_name = '{extract}' AND len(fields) = {len(EXTRACTS[extract])}"
    )
    return f"WHEN {is_complete} THEN if({all_fit}, NULL, 'bad_value')"


VALIDATED_RECORDS = f"""
SELECT *, CASE {" ".join(map(_reject_reason_sql, EXTRACTS))} ELSE 'malformed' END AS reject_reason
FROM ({_SPLIT_RECORDS})
WHERE record_no <> 0
"""


def typed_records_sql(extract: str) -> str:
    """An extract's records with their origin and typed values. Rejected ones have no values."""
    values = ", ".join(
        _cast_field_sql(*field) for field in enumerate(EXTRACTS[extract], 1)
    )
    return f"""
    SELECT file_name, record_no, landed_at, {values}, reject_reason
    FROM (SELECT * REPLACE (if(reject_reason IS NULL, fields, NULL) AS fields) FROM ({VALIDATED_RECORDS}))
    WHERE extract_name = '{extract}'
    """


LOADED_TABLES = {
    f"raw_{name}": f"SELECT {', '.join(schema.names)} FROM ({typed_records_sql(name)}) WHERE reject_reason IS NULL"
    for name, schema in EXTRACTS.items()
}

LANDED_FILES_LOAD = f"""
SELECT file_name, extract_name, count(*) AS n_records, count(*) FILTER (reject_reason IS NULL) AS n_loaded,
       count(*) FILTER (reject_reason = 'malformed') AS n_malformed,
       count(*) FILTER (reject_reason = 'bad_value') AS n_bad_value
FROM ({VALIDATED_RECORDS})
GROUP BY ALL
"""

LANDED_FILES_LOAD_RESUME = f"""
WITH files AS (SELECT file_name, extract_name, min(landed_at) < '2024-03-10' AS early FROM landed_records GROUP BY ALL)
SELECT extract_name, count(file_name) AS n_files, count(*) FILTER (early) AS n_files_skipped,
       coalesce(sum(n_loaded) FILTER (early), 0)::bigint AS n_rows_first_run,
       coalesce(sum(n_loaded), 0)::bigint AS n_rows
FROM (SELECT unnest({list(EXTRACTS)}) AS extract_name)
LEFT JOIN files USING (extract_name)
LEFT JOIN ({LANDED_FILES_LOAD}) USING (file_name, extract_name)
GROUP BY ALL
"""

LANDED_ORDERS_TYPED = f"""
SELECT file_name, record_no, order_id, customer_id, order_status,
       order_purchase_timestamp AS order_purchase_ts,
       order_approved_at AS order_approved_ts,
       order_delivered_carrier_date AS order_delivered_carrier_ts,
       order_delivered_customer_date AS order_delivered_customer_ts,
       order_estimated_delivery_date AS order_estimated_delivery_ts,
       reject_reason
FROM ({typed_records_sql("orders")})
"""

LANDED_SCHEMA_INFERENCE = rf"""
WITH cells AS (
    SELECT file_name, record_no, len(fields) AS width, unnest(range(1, width + 1))::int AS column_position,
           unnest(fields) AS cell
    FROM ({_SPLIT_RECORDS})
), headers AS (
    SELECT file_name, width, column_position, coalesce(cell, '') AS column_name FROM cells WHERE record_no = 0
)
SELECT file_name, column_position, column_name, count(cell) AS n_values, CASE
    WHEN bool_and(regexp_full_match(cell, '-?(\d|[1-9]\d{{1,17}})')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, '-?(\d|[1-9]\d{{1,17}})(\.\d+)?')) THEN 'double'
    WHEN bool_and(length(cell) = 19 AND {_TIMESTAMP_CHECK.format("cell")}) THEN 'timestamp'
    ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN (FROM cells WHERE record_no <> 0 AND cell IS NOT NULL) USING (file_name, width, column_position)
GROUP BY file_name, column_position, column_name
"""

LOAD_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in RAW_TABLES
)
