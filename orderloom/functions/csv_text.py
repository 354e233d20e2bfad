"""Strict parsing of CSV records stored in a string column.

Spark's ``from_csv`` silently repairs stray quotes and pads short records. Quarantining malformed records
requires strict RFC 4180 validation, so each record is first matched against a regex built from its schema.
Matching records can be safely split and cast.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all, split, when
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r'[^",\r\n]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED})'
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED})"?+,'
_NOT_EMPTY = r'(?!(?:"")?(?:,|\z))'

# Match a valid calendar date followed by a time of day.
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_NON_LEAP_DAY = r"(?!0000)\d{4}-(?!02-(?:29|30)|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
TIMESTAMP_PATTERN = (
    rf"(?:{_NON_LEAP_DAY}|{_LEAP_DAY}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)

# Validation regex for each data type.
_TYPE_PATTERNS = {
    IntegerType: r"-?\d{1,9}",
    LongType: r"-?\d{1,9}",
    DecimalType: r"-?\d{1,8}(?:\.\d{1,2})?",
    TimestampNTZType: TIMESTAMP_PATTERN,
}


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex."""
    return text.rlike(rf"\A{pattern}\z")


def is_well_formed(record: Column, n_fields: int | None = None) -> Column:
    """Check whether a record has valid quoting and, if specified, exactly ``n_fields`` fields."""
    quantifier = "*" if n_fields is None else f"{{{n_fields - 1}}}"
    return matches_pattern(record, f"{_FIELD}(?:,{_FIELD}){quantifier}+")


def matches_schema(
    record: Column, schema: StructType, required: Collection[str] = ()
) -> Column:
    """Check whether a record is well formed and matches the schema's types. Only optional fields may be empty."""

    def build_field_pattern(field: StructField) -> str:
        required_lookahead = _NOT_EMPTY if field.name in required else ""
        if isinstance(field.dataType, StringType):
            return required_lookahead + _FIELD
        value_pattern = f"(?:{_TYPE_PATTERNS[type(field.dataType)]})?+"
        return f'{required_lookahead}(?:"{value_pattern}"|{value_pattern})'

    return matches_pattern(record, ",".join(map(build_field_pattern, schema)))


def split_record(record: Column) -> Column:
    """Split a well-formed record into fields without their outer quotes. Apply ``unescape_field`` to each afterwards."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unescape_field(field_expr: str) -> Column:
    """Unescape doubled quotes in a field given as a SQL expression. Empty fields, quoted or not, become null."""
    return expr(f"""replace(nullif({field_expr}, ''), '""', '"')""")
