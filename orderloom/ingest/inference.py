"""Infer each landed file's column types from all of its records to detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    when,
)

from orderloom.functions.csv_text import (
    TIMESTAMP_PATTERN,
    unescape_field,
    matches_pattern,
    is_well_formed,
    split_record,
)
from orderloom.ingest.records import is_header

# Regex for each type, narrowest first. A leading zero indicates a code, such as a zip code, rather than a number.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(?:\.\d++)?",
    "timestamp": TIMESTAMP_PATTERN,
}


def infer_column_types(landed: DataFrame) -> DataFrame:
    """Return one row per file and header field with the narrowest type that matches every non-empty value.

    Records with invalid quoting or a different field count from their header are ignored. Values are
    aggregated by field count before joining to the headers, so the join handles only a few rows per file.
    """
    join_keys = ["file_name", "n_fields", "position"]
    value = col("value")
    type_checks = (
        bool_and(matches_pattern(value, pattern)).alias(name)
        for name, pattern in TYPE_PATTERNS.items()
    )
    column_stats = (
        _fields(landed.filter(~is_header()))
        .groupBy(join_keys)
        .agg(count(value).alias("n_values"), *type_checks)
    )
    inferred_type = coalesce(
        *(when(col(name), name) for name in TYPE_PATTERNS), lit("string")
    )
    return (
        _fields(landed.filter(is_header()))
        .join(column_stats, join_keys, "left")
        .select(
            "file_name",
            (col("position") + 1).alias("column_position"),
            coalesce(value, lit("")).alias("column_name"),
            coalesce("n_values", lit(0)).alias("n_values"),
            inferred_type.alias("inferred_type"),
        )
    )


def _fields(landed: DataFrame) -> DataFrame:
    records = landed.select("file_name", "record_no", "record_text").distinct()
    text = col("record_text")
    return (
        records.select(
            "file_name", when(is_well_formed(text), split_record(text)).alias("fields")
        )
        .select(
            "file_name",
            array_size("fields").alias("n_fields"),
            posexplode_outer("fields"),
        )
        .filter(col("pos").isNotNull())
        .select(
            "file_name",
            "n_fields",
            col("pos").alias("position"),
            unescape_field("col").alias("value"),
        )
    )
