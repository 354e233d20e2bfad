"""Versioned Parquet tables with a write-then-commit protocol.

Overwriting Parquet in place deletes the old data before the new data is complete. Instead, every write goes
to a new directory, which becomes visible only when a numbered version file references it. A job that fails
midway leaves the table unchanged, and a job can read the table it is about to overwrite.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from orderloom.session import scale_shuffle_partitions
from orderloom.sources import catalog, files
from orderloom.sources.inputs import create_local_df

if TYPE_CHECKING:
    from orderloom.sources.warehouse import Warehouse

BATCH_ID = "batch_id"
UNPARTITIONED_KEY = "*"
# Tables consist mostly of IDs, which Snappy cannot compress unless they repeat.
COMPRESSION = "zstd"


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been built."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, the directory for each partition value, and writer metadata (``notes``)."""

    columns: dict
    folders: dict[str, str]
    partition_by: str | None = None
    notes: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class Table:
    """A warehouse table named ``schema.table``. Metadata passed as ``notes`` is committed atomically with the data."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.path = warehouse.path(name)

    def exists(self) -> bool:
        return self.version_number() > 0

    def version_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        name = files.get_last_glob_match(self.spark, f"{self.path}/_versions/*.json")
        return int(name.removesuffix(".json")) if name else 0

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        number = self.version_number()
        if not number:
            raise MissingTableError(
                f"{self.name} is missing from {self.warehouse.root}. Build it first."
            )
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_path(number)))
        )

    def notes(self) -> dict:
        """Return the latest commit metadata, such as a row count. Empty before the first commit."""
        return self.current().notes if self.exists() else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes do not affect the result."""
        version = self.current()
        paths = [
            path
            for value, path in version.folders.items()
            if partitions is None or value in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema)
        if version.partition_by in version.schema.names:
            reader = reader.option("basePath", self.path)
        return scale_shuffle_partitions(reader.parquet(*paths)).to(version.schema)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the rows appended under the given batch IDs."""
        return self.read(set(map(str, batch_ids)))

    def replace(
        self, df: DataFrame, partition_by: str | None = None, **notes: object
    ) -> Table:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self.commit(self.write(df, partition_by), **notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        prepartitioned_df: DataFrame | None = None,
        **notes: object,
    ) -> Table:
        """Overwrite only the given partitions with ``df`` and ``prepartitioned_df``, dropping any left empty."""
        current = self.current()
        written_dirs = self.write(
            df.select(current.schema.names), current.partition_by, prepartitioned_df
        ).folders
        if written_dirs.keys() - set(partitions):
            raise ValueError(
                f"Some rows lie outside the partitions to replace in {self.name}."
            )
        unchanged_dirs = {
            value: path
            for value, path in current.folders.items()
            if value not in partitions
        }
        return self.commit(
            replace(current, folders=unchanged_dirs | written_dirs), **notes
        )

    def link(self, path: str, schema: StructType) -> Table:
        """Point the table at external Parquet data without copying it."""
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"There is no Parquet data at {path}.")
        return self.commit(
            TableVersion(
                schema.jsonValue(),
                {UNPARTITIONED_KEY: files.qualify_path(self.spark, path)},
            )
        )

    def append(self, df: DataFrame, batch_id: int) -> Table:
        """Append ``df`` under ``batch_id``; see ``take_batch``."""
        return self.take_batch(
            batch_id, self.write(df).folders[UNPARTITIONED_KEY], df.schema
        )

    def take_batch(
        self,
        batch_id: int,
        batch_dir: str | None,
        schema: StructType,
        replacing: bool = False,
    ) -> Table:
        """Commit ``batch_dir`` as the latest batch, retaining batches with lower IDs unless ``replacing`` is set.

        Reusing a batch ID overwrites that batch, so retrying the last commit is idempotent. Existing data that was
        not written in batches is retained under negative IDs. An empty batch has no directory.
        """
        batch_dirs = {}
        if not replacing and self.exists():
            current = self.current()
            if current.partition_by in schema.names:
                raise ValueError(
                    f"{self.name} is stored by {current.partition_by} and cannot be appended to."
                )
            batch_dirs = {
                number: path
                for number, path in self._as_batches(current).items()
                if int(number) < batch_id
            }
            existing_fields = [
                column
                for column in current.schema
                if column.name != current.partition_by
            ]
            schema = StructType(
                [
                    *existing_fields,
                    *(
                        column
                        for column in schema
                        if column.name not in current.schema.names
                    ),
                ]
            )
        if batch_dir:
            batch_dirs[str(batch_id)] = batch_dir
        return self.commit(
            TableVersion(schema.toNullable().jsonValue(), batch_dirs, BATCH_ID)
        )

    def write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        prepartitioned_df: DataFrame | None = None,
    ) -> TableVersion:
        """Write ``df`` to a new directory and return an uncommitted version to pass to ``commit``.

        ``prepartitioned_df`` holds additional rows read directly from existing partitions, which need no shuffle.
        """
        output_dir = f"{self.path}/write_id=w{uuid.uuid4().hex}"
        schema_json = df.schema.toNullable().jsonValue()
        if partition_by is not None:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        if prepartitioned_df is not None:
            df = df.unionByName(prepartitioned_df)
        df.write.parquet(output_dir, partitionBy=partition_by, compression=COMPRESSION)
        if partition_by is None:
            return TableVersion(schema_json, {UNPARTITIONED_KEY: output_dir})
        return TableVersion(
            schema_json,
            list_partition_dirs(self.spark, output_dir, partition_by),
            partition_by,
        )

    def commit(self, version: TableVersion, **notes: object) -> Table:
        """Make ``version`` the current version and publish it to the catalog."""
        previous = self.current() if version.partition_by and self.exists() else None
        self._record(version, notes)
        self.publish(version, previous)
        return self

    def annotate(self, **notes: object) -> None:
        """Commit additional metadata without changing the data."""
        self._record(self.current(), notes)

    def publish(
        self, version: TableVersion | None = None, previous: TableVersion | None = None
    ) -> str:
        """Register the table's directories in the catalog and return its SQL name."""
        version = version or self.current()
        entry = self.warehouse.catalog_entry(self.name)
        schema = version.schema
        if version.partition_by is None:
            entry.publish_table(schema, version.folders[UNPARTITIONED_KEY])
            return entry.name
        if version.partition_by == BATCH_ID:
            schema = StructType([*schema, StructField(BATCH_ID, LongType())])
        registered_dirs = (previous or version).folders
        entry.publish_partitioned_table(
            schema, self.path, version.partition_by, version.folders, registered_dirs
        )
        return entry.name

    def _as_batches(self, version: TableVersion) -> dict[str, str]:
        if version.partition_by == BATCH_ID:
            return version.folders
        if version.partition_by is None and files.is_file(
            self.spark, version.folders[UNPARTITIONED_KEY]
        ):
            # A catalog partition must be a directory, so copy a single linked file into one.
            version = self.write(self.read())
        return {
            str(-number): path
            for number, path in enumerate(version.folders.values(), 1)
        }

    def _record(self, version: TableVersion, notes: Mapping) -> None:
        version_json = json.dumps(
            asdict(replace(version, notes={**version.notes, **notes})), indent=1
        )
        files.write_text_atomically(
            self.spark, self._version_path(self.version_number() + 1), version_json
        )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


def collect_partition_values(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct partition values, formatted as in directory names. Assumes low cardinality."""
    values = df.select(column).distinct().select(col(column).cast("string"))
    return {value or catalog.NULL_PARTITION for (value,) in values.collect()}


def list_partition_dirs(
    spark: SparkSession, base_dir: str, column: str
) -> Mapping[str, str]:
    """Map each partition value of ``column`` to its subdirectory under ``base_dir``."""
    prefix = f"{column}="
    names = (
        name for name in files.list_dir(spark, base_dir) if name.startswith(prefix)
    )
    return {name.removeprefix(prefix): f"{base_dir}/{name}" for name in names}
