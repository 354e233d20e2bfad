"""Generate the data dictionary for a built warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, lit, struct
from pyspark.sql.types import StructField

from orderloom.models import registry
from orderloom.models.staging import VIEWS
from orderloom.operators.frames import union_all
from orderloom.plans.inventory import LAYERS, published
from orderloom.quality.data_tests import DATA_TESTS, DataTest
from orderloom.sources.tables import BATCH_ID
from orderloom.sources.warehouse import Warehouse

DICTIONARY_TABLE = "docs.data_dictionary"


def write_dictionary(
    warehouse: Warehouse, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Write and return the data dictionary, with one row per column of every raw table and model.

    Types, descriptions and counts are read through the catalog, so they match what SQL users see. Dependencies and
    tests come from the same definitions that a build uses.
    """

    def describe_table(name: str) -> DataFrame:
        df = published(warehouse, name).drop(BATCH_ID)
        description = warehouse.spark.catalog.getTable(
            warehouse.catalog_name(f"{LAYERS[name]}.{name}")
        ).description
        dependencies = VIEWS[name].sources if name in VIEWS else registry.needs(name)

        def describe_column(field: StructField) -> Column:
            return struct(
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(description).alias("description"),
                _comma_separated(dependencies).alias("depends_on"),
                _comma_separated(
                    test.name
                    for test in tests
                    if (test.model, test.column) == (name, field.name)
                ).alias("tests"),
                count("*").alias("n_rows"),
                count_if(df[field.name].isNull()).alias("n_null"),
            )

        columns_df = df.agg(array(*map(describe_column, df.schema)).alias("columns"))
        return columns_df.selectExpr(
            f"'{LAYERS[name]}' AS schema_name",
            f"'{name}' AS table_name",
            "inline(columns)",
        )

    return warehouse.replace(
        DICTIONARY_TABLE, union_all(map(describe_table, LAYERS)).coalesce(1)
    )


def _comma_separated(names: Iterable[str]) -> Column:
    return lit(",".join(sorted(names)) or None).cast("string")
