"""Helpers for running Python on executors in bounded Arrow batches and materializing intermediate results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from orderloom.session import apply_defaults
from orderloom.sources import files
from orderloom.sources.scratch import Scratch, make_unique_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = 4 * 2**20
_OUTPUT_BATCH_ROWS = 2048
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "orderloom-executors.zip"
_archive_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size for Python workers and ship this package to the executors."""
    if apply_defaults(spark).conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _archive_lock:
        # If the package is not a directory, it was passed to spark-submit as an archive and executors already have it.
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in _PACKAGE_DIR.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = files.qualify_path(
                spark, f"{make_unique_path(spark, 'code')}/{_ARCHIVE_NAME}"
            )
            files.write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
    return spark


class Steps(Scratch):
    """Scratch storage for an operator's intermediate results.

    By default, a step's shuffle files are deleted once it is written, because they can hold an entire corpus.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(prepare_session(spark), compression="zstd")

    def store(self, df: DataFrame) -> DataFrame:
        if self.spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
            return super().store(df)
        self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            return super().store(df)
        finally:
            self.spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the final result and retain it when the intermediate steps are cleaned up."""
        return self.keep(self.store(df))


def batch_udf(func: Callable[..., Iterable], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes one list per input column and returns one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(func(*(column.to_pylist() for column in columns))), arrow_type
        )

    # Mark as nondeterministic so Spark does not inline the UDF into filters on its result and evaluate it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


def row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF from a row-at-a-time function. Data is still transferred in Arrow batches."""
    return batch_udf(lambda *columns: map(func, *columns), return_type)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
    at_once: int = _OUTPUT_BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, buffering up to ``at_once`` output rows per batch."""
    spark_schema = DataType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch), strict=True)
        )
        for results in batched(func(rows), at_once):
            yield pa.record_batch(
                [list(values) for values in zip(*results, strict=True)],
                schema=arrow_schema,
            )

    apply.__name__ = getattr(func, "func", func).__name__
    return df.mapInArrow(apply, spark_schema)
