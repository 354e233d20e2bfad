"""A warehouse of tables under one root directory, registered in the Spark catalog as ``schema.table``."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.session import apply_defaults, run_concurrently
from orderloom.sources import catalog, files
from orderloom.sources.descriptions import DESCRIPTIONS
from orderloom.sources.inputs import input_path, read_input
from orderloom.sources.schemas import INPUT_TABLES, RAW_TABLES
from orderloom.sources.scratch import make_unique_path
from orderloom.sources.tables import COMPRESSION, Table, list_partition_dirs


class Warehouse:
    """A collection of tables named ``"schema.table"`` and stored at ``<root>/<schema>/<table>``.

    The files are the source of truth. The catalog only references them, so a warehouse can be opened from any
    session, with or without a metastore. ``schema_prefix`` namespaces warehouses that share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = apply_defaults(spark)
        self.root = files.qualify_path(spark, root)
        self.schema_prefix = schema_prefix
        self._known_schemas: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for a single job in the cluster's shared directory, with a unique schema prefix."""
        return cls(
            spark, make_unique_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def table(self, name: str) -> Table:
        return Table(self, name)

    def tables(self) -> list[Table]:
        """List all tables that have a committed version."""
        paths = files.glob_paths(self.spark, f"{self.root}/*/*/_versions")
        tables = (self.table(".".join(path.split("/")[-3:-1])) for path in paths)
        return [table for table in tables if table.exists()]

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def catalog_name(self, name: str) -> str:
        """Return the SQL name of a table or view, creating its schema if needed."""
        schema = name.partition(".")[0]
        if schema not in self._known_schemas:
            catalog.create_schema(
                self.spark, self.schema_prefix + schema, self.path(schema)
            )
            self._known_schemas.add(schema)
        return self.schema_prefix + name

    def catalog_entry(self, name: str) -> catalog.CatalogEntry:
        description = DESCRIPTIONS.get(name, "Published by orderloom.")
        return catalog.CatalogEntry(
            self.spark, self.catalog_name(name), self.root, description
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        return self.table(name).replace(df, partition_by).read()

    def link_raw_tables(
        self, data_dir: str, tables: Sequence[str] = tuple(RAW_TABLES)
    ) -> Warehouse:
        """Register the Parquet tables in ``data_dir`` under the raw schema without copying them."""

        def link_table(table: str) -> None:
            self.table(f"raw.{table}").link(
                input_path(data_dir, table), INPUT_TABLES[table]
            )

        run_concurrently(self.spark, link_table, tables)
        return self

    def copy_raw_tables(self, data_dir: str) -> Warehouse:
        """Copy the Parquet tables in ``data_dir`` into the raw schema so the warehouse is self-contained."""

        def copy_table(table: str) -> None:
            self.table(f"raw.{table}").replace(read_input(self.spark, data_dir, table))

        run_concurrently(self.spark, copy_table, RAW_TABLES)
        return self

    def distribute(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        batch_id: int | None = None,
    ) -> DataFrame:
        """Route rows to multiple tables in a single pass and return all written rows.

        ``destination`` evaluates to each row's target table, and ``columns_by_table`` lists the columns each table
        exposes. With a ``batch_id``, the rows are appended as that batch; otherwise they overwrite the tables.
        """
        output_dir = f"{self.root}/_batches/{uuid.uuid4().hex}"
        routed = df.withColumn("destination", destination)
        routed.write.partitionBy("destination").parquet(
            output_dir, compression=COMPRESSION
        )
        dirs_by_table = list_partition_dirs(self.spark, output_dir, "destination")

        def commit_batch(name: str) -> None:
            schema = StructType(
                [routed.schema[column] for column in columns_by_table[name]]
            )
            self.table(name).take_batch(
                batch_id or 0,
                dirs_by_table.get(name),
                schema,
                replacing=batch_id is None,
            )

        run_concurrently(self.spark, commit_batch, columns_by_table)
        return (
            self.spark.read.schema(routed.schema)
            .parquet(output_dir)
            .drop("destination")
        )

    def unused_folders(self) -> list[str]:
        """List directories no table currently references: superseded versions and output from interrupted jobs.

        They are never deleted automatically, as readers may still be using them. In-progress writes are also listed.
        """
        referenced_dirs = {
            path for table in self.tables() for path in table.current().folders.values()
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_dirs}
        unused_dirs = []
        for output_dir in files.glob_paths(
            self.spark, f"{self.root}/{{*/*/write_id=*,_batches/*}}"
        ):
            candidates = (
                files.glob_paths(self.spark, f"{output_dir}/*=*")
                if output_dir in referenced_parents
                else [output_dir]
            )
            unused_dirs += [path for path in candidates if path not in referenced_dirs]
        return unused_dirs
