"""Intermediate data stored in the shared checkpoint directory, where it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import is_local_mode
from orderloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder on storage that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/orderloom-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, computing it once and truncating its lineage.

    Unlike caching, this survives executor loss. Unlike ``checkpoint``, it gives Spark accurate size statistics
    and allows column pruning downstream. The files are not deleted, since a lazily evaluated result may read them
    at any time; use ``Scratch`` for data that is only needed temporarily.
    """
    return Scratch(rows.sparkSession).store(rows)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a ``with`` block, reading it back through ``spark``. Delete the files on exit."""
    with Scratch(spark) as scratch:
        yield scratch.store(rows)


class Scratch:
    """Context manager for a job's intermediate results. On exit, it deletes only the directories it wrote."""

    def __init__(self, spark: SparkSession, compression: str | None = None) -> None:
        self.spark = spark
        self._compression = compression
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for stored_df in list(self._folders):
            self.release(stored_df)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to a new scratch directory as Parquet and read it back."""
        path = make_unique_path(self.spark, "step")
        rows.write.parquet(path, compression=self._compression)
        stored_df = self.spark.read.schema(rows.schema).parquet(path)
        self._folders[stored_df] = path
        return stored_df

    def keep(self, stored_df: DataFrame) -> DataFrame:
        """Exclude a DataFrame returned by ``store`` from cleanup on exit."""
        del self._folders[stored_df]
        return stored_df

    def release(self, stored_df: DataFrame) -> None:
        """Delete the files of a ``store`` result, which must not be read again. No-op for untracked DataFrames."""
        if path := self._folders.pop(stored_df, None):
            filesystem, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            filesystem.delete(hadoop_path, True)
