"""Read input tables from a data directory containing one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.session import apply_defaults, scale_shuffle_partitions
from orderloom.sources import files
from orderloom.sources.schemas import INPUT_TABLES

# Limit the input per micro-batch so that a large backlog is processed in restartable increments.
BYTES_PER_BATCH = 64 * 2**30


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return scale_shuffle_partitions(
        apply_defaults(spark)
        .read.schema(INPUT_TABLES[table])
        .parquet(input_path(data_dir, table))
    )


def read_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple input tables into a dict keyed by table name."""
    return {table: read_input(spark, data_dir, table) for table in tables}


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, including both existing and newly arriving files."""
    path = input_path(data_dir, table)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so convert a single file path to a matching glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = apply_defaults(spark).readStream.schema(INPUT_TABLES[table])
    # Use a very large maxFileAge so that files arriving with an old modification time are not ignored.
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    ).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a run report, without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
