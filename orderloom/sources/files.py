"""File utilities for any storage Spark is configured to use: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving relative paths against the working directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files under the path are added, removed or replaced."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    status = filesystem.getFileStatus(hadoop_path)
    return f"{path} {summary.getFileCount()} {summary.getLength()} {status.getModificationTime()}"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the entries in a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, if any. Relies on Hadoop returning sorted matches."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    return statuses[-1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. The target path must not already exist."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another job has already written {path}.")
