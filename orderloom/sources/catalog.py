"""Publish tables and views to the Spark catalog for SQL users and BI tools."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OWNER = "orderloom.warehouse"
_LAYOUT = "orderloom.layout"
_CONTENT = "orderloom.content"


class NameTakenError(ValueError):
    """Raised when a catalog name is already used by another warehouse or an unrelated table or view."""


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}")


@dataclass(frozen=True)
class CatalogEntry:
    """A catalog table or view, tagged with its ``owner`` (a warehouse root path). Only the owner may replace it."""

    spark: SparkSession
    name: str
    owner: str
    description: str

    def publish_view(self, query: str) -> None:
        self.own_properties()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} {self._remarks({})} AS {query}"
        )

    def publish_table(self, schema: StructType, location: str) -> None:
        """Register an external Parquet table. If its definition is unchanged, update its location atomically."""
        table_ddl = f"({_format_column_ddl(schema)}) USING parquet"
        existing_properties = self.own_properties()
        if existing_properties.get(_LAYOUT) == _digest(table_ddl, self.description):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(location)}"
            )
        else:
            self._create(table_ddl, location, replacing=bool(existing_properties))

    def publish_partitioned_table(
        self,
        schema: StructType,
        root: str,
        partition_by: str,
        locations: Mapping[str, str],
        previous_locations: Mapping[str, str],
    ) -> None:
        """Register a partitioned external table with one location per partition value.

        If the catalog still matches ``previous_locations``, only the changed partitions are updated.
        """

        def format_partition_spec(value: str) -> str:
            return f"PARTITION ({partition_by} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)})"

        table_ddl = f"({_format_column_ddl(schema)}) USING parquet PARTITIONED BY ({partition_by})"
        existing_properties = self.own_properties()
        if (existing_properties.get(_LAYOUT), existing_properties.get(_CONTENT)) != (
            _digest(table_ddl, self.description),
            _digest(previous_locations),
        ):
            self._create(table_ddl, root, replacing=bool(existing_properties))
            previous_locations = {}
        if partitions_to_drop := previous_locations.items() - locations.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(format_partition_spec(v) for v, _ in partitions_to_drop)}"
            )
        if partitions_to_add := locations.items() - previous_locations.items():
            partition_clauses = " ".join(
                f"{format_partition_spec(value)} LOCATION {_quote_literal(location)}"
                for value, location in partitions_to_add
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET {_format_table_properties({_CONTENT: _digest(locations)})}"
        )

    def _create(self, table_ddl: str, location: str, replacing: bool) -> None:
        if replacing:
            # Tables owned by this warehouse are external, so dropping one does not delete its data files.
            self.spark.sql(f"DROP TABLE {self.name}")
        metadata_clauses = self._remarks(
            {_LAYOUT: _digest(table_ddl, self.description)}
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} {table_ddl} LOCATION {_quote_literal(location)} {metadata_clauses}"
        )

    def own_properties(self) -> dict[str, str]:
        """Return the entry's table properties, or an empty dict if it does not exist. Raise on an owner mismatch."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_OWNER) != _digest(self.owner):
            raise NameTakenError(
                f"{self.name} belongs to something else. Give the warehouse a schema prefix."
            )
        return properties

    def _remarks(self, properties: Mapping[str, str]) -> str:
        return f"COMMENT {_quote_literal(self.description)} {_format_table_properties({_OWNER: _digest(self.owner), **properties})}"


def _format_table_properties(properties: Mapping[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{_quote_literal(key)} = {_quote_literal(value)}' for key, value in properties.items())})"


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _format_column_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{column.name.replace('`', '``')}` {column.dataType.simpleString()}"
        for column in schema
    )


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
