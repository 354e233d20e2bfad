"""Full refresh of the raw schema from a directory of CSV extracts, preserving source values.

An extract is ``<name>.csv``: a single file or a directory of files with the same header. Large files are split
across tasks, and records are parsed according to RFC 4180 regardless of file size.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructType

from orderloom.functions.csv_text import unescape_field, is_well_formed, split_record
from orderloom.operators.frames import union_all
from orderloom.quality.profiles import compute_exact_profile
from orderloom.session import run_concurrently
from orderloom.sources import files
from orderloom.sources.csv_records import read_header, read_records
from orderloom.sources.schemas import EXTRACTS, RAW_TABLES
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import TableVersion
from orderloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ROW_COUNTS_TABLE = "audit.raw_row_counts"

# RFC 4180 with no trimming. By default, Spark escapes with backslashes and strips whitespace.
_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def extract_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.csv"


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV extract that round-trips through ``read_extract``."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_extract(
    spark: SparkSession, path: str, schema: StructType, scratch: Scratch | None = None
) -> DataFrame:
    """Read an extract and cast it to ``schema``, matching columns by header and keeping extra ones as strings.

    An invalid record fails the read, since a full refresh must not drop rows silently. Empty strings become
    null; all other values are preserved. Intermediate data shares the lifetime of ``scratch``, if provided.
    """
    header = read_header(spark, path) or schema.names
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(
            f"The extract {path} lacks the columns {', '.join(missing_columns)}."
        )
    text = col("text")
    parse_error = raise_error(
        format_string("%s has a record that does not fit: %.200s", "file", text)
    )

    def parse_field(index: int, name: str) -> Column:
        field = unescape_field(f"fields[{index}]")
        if name in schema.names and schema[name].dataType != StringType():
            field = when(
                field.isNotNull(),
                coalesce(field.try_cast(schema[name].dataType), parse_error),
            )
        return field.alias(name or f"_c{index}")

    fields = when(is_well_formed(text, len(header)), split_record(text)).otherwise(
        parse_error
    )
    records = read_records(scratch or Scratch(spark), path, header).withColumn(
        "fields", fields
    )
    return records.select(
        *(parse_field(index, name) for index, name in enumerate(header))
    )


def load_extracts(
    warehouse: Warehouse, directory: str, paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite the six raw tables with the extracts in ``directory`` and return their row counts.

    ``paths`` overrides the default path of individual extracts. No table is committed until every
    extract has been read in full.
    """
    spark = warehouse.spark
    paths = {name: extract_path(directory, name) for name in EXTRACTS} | dict(
        paths or {}
    )
    if paths.keys() != EXTRACTS.keys():
        raise ValueError(f"The only extracts are {', '.join(EXTRACTS)}.")
    missing_paths = [path for path in paths.values() if not files.exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(
            f"Nothing was loaded, because these extracts are missing: {', '.join(missing_paths)}."
        )

    def stage_extract(name: str) -> TableVersion:
        with Scratch(spark) as scratch:
            return warehouse.table(raw_table_name(name)).write(
                read_extract(spark, paths[name], EXTRACTS[name], scratch)
            )

    for name, version in zip(
        EXTRACTS, run_concurrently(spark, stage_extract, EXTRACTS), strict=True
    ):
        warehouse.table(raw_table_name(name)).commit(version)
        logger.info("Loaded %s from %s", raw_table_name(name), paths[name])
    return record_row_counts(warehouse)


def raw_table_name(extract: str) -> str:
    """Return the name of an extract's target table in the warehouse."""
    return f"raw.raw_{extract}"


def record_row_counts(warehouse: Warehouse) -> DataFrame:
    """Write the current row count of each raw table to the audit table and return the counts."""
    counts = union_all(
        warehouse.read(f"raw.{name}").agg(
            lit(name).alias("table_name"), count("*").alias("n_rows")
        )
        for name in RAW_TABLES
    )
    return warehouse.replace(ROW_COUNTS_TABLE, counts.coalesce(1))


def profile_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Compute exact statistics for every raw table column, for reconciliation against the source system."""
    return compute_exact_profile(
        {name: warehouse.read(f"raw.{name}") for name in RAW_TABLES}
    )
