"""Parse landed CSV records into typed rows and assign a reject reason to invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from orderloom.functions.csv_text import (
    unescape_field,
    matches_schema,
    is_well_formed,
    split_record,
)
from orderloom.sources.schemas import EXTRACTS

MALFORMED, BAD_VALUE = "malformed", "bad_value"

REJECTS_TABLE = "quarantine.landed_records"
LINEAGE_COLUMNS = ("file_name", "record_no", "extract_name", "landed_at")
REJECT_COLUMNS = (*LINEAGE_COLUMNS, "record_text", "reject_reason")


def is_header() -> Column:
    return col("record_no") == 0


def is_rejected() -> Column:
    return col("reject_reason").isNotNull()


def parse_extract_records(
    landed: DataFrame, extract: str, needs_key: bool = False
) -> DataFrame:
    """Parse one extract's records, dropping headers and duplicates from retried transfers."""
    records = landed.filter((col("extract_name") == extract) & ~is_header()).distinct()
    return parse_records(records, [extract], needs_key)


def parse_records(
    records: DataFrame,
    extracts: Sequence[str] = tuple(EXTRACTS),
    needs_key: bool = False,
) -> DataFrame:
    """Parse records in a single pass into lineage columns, ``reject_reason`` and the columns of all ``extracts``.

    The reason is 'malformed' for an unknown extract, invalid quoting or a wrong field count. It is 'bad_value'
    for a type mismatch or, with ``needs_key``, an empty first field. Rejected records keep ``record_text`` and
    have null data columns; valid records populate their own extract's columns and have a null ``record_text``.
    """
    text = col("record_text")
    column_types = {
        column.name: column.dataType for name in extracts for column in EXTRACTS[name]
    }
    return (
        records.withColumn("reject_reason", _reject_reason(text, extracts, needs_key))
        .withColumn("fields", when(~is_rejected(), split_record(text)))
        .select(
            *LINEAGE_COLUMNS,
            when(is_rejected(), text).alias("record_text"),
            "reject_reason",
            *(
                unescape_field(_field_sql(name, extracts)).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            ),
        )
    )


def _reject_reason(text: Column, extracts: Sequence[str], needs_key: bool) -> Column:
    reason = when(~col("extract_name").isin(*extracts), MALFORMED)
    for name in extracts:
        matches_extract = col("extract_name") == name
        schema = EXTRACTS[name]
        reason = reason.when(
            matches_extract & matches_schema(text, schema, schema.names[:needs_key]),
            None,
        )
        reason = reason.when(
            matches_extract & is_well_formed(text, len(schema)), BAD_VALUE
        )
    return reason.otherwise(MALFORMED)


def _field_sql(column: str, extracts: Sequence[str]) -> str:
    """Build SQL that selects a column's field by its index in the schema of the record's extract."""
    field_indexes = {
        name: EXTRACTS[name].names.index(column)
        for name in extracts
        if column in EXTRACTS[name].names
    }
    cases = " ".join(
        f"WHEN '{name}' THEN get(fields, {index})"
        for name, index in field_indexes.items()
    )
    return f"CASE extract_name {cases} END"
