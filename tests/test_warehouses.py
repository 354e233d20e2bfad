"""Tests for warehouse isolation, reopening, storefront loads, the data dictionary and custom data tests."""

from __future__ import annotations

from graphlib import CycleError

import pytest

from orderloom.ingest.landed import load_new_files
from orderloom.models import queries as models
from orderloom.plans import build, inventory, plain_sql, queries
from orderloom.plans.dictionary import write_dictionary
from orderloom.plans.reopen import open_warehouse
from orderloom.plans.storefronts import add_storefront
from orderloom.plans.update import apply_order_changes
from orderloom.quality.data_tests import DATA_TESTS, parse_tests, sql_test
from orderloom.sources.catalog import NameTakenError
from orderloom.sources.inputs import read_input
from orderloom.sources.tables import MissingTableError
from orderloom.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stopped_before_publishing,
)

CUSTOM_TESTS_TOML = """
[[unique]]
model = "stg_order_items"
column = "order_id, seller_id"
severity = "warn"

[[relationship]]
model = "fct_order_items"
column = "product_id"
to = "dim_products"
severity = "warn"

[[sql_test]]
model = "dim_products"
name = "short_names"
query = "SELECT * FROM {dim_products} SEMI JOIN {stg_order_items} USING (product_id) WHERE product_id RLIKE '^.{4}$'"

[[accepted_values]]
model = "mart_category_performance"
column = "category"
values = ["books"]
"""


def test_queries_are_isolated_from_existing_warehouse_and_each_other(
    spark, shop, awkward, tmp_path
):
    build.refresh(Warehouse(spark, str(tmp_path)).link_raw_tables(shop), ["stg_orders"])
    first_df, second_df = (
        queries.warehouse_full_refresh(spark, data_dir) for data_dir in (awkward, shop)
    )
    models.stg_orders(spark, awkward)
    assert spark.table("staging.stg_orders").count() == 6
    assert_matches_sql(first_df, awkward, plain_sql.WAREHOUSE_FULL_REFRESH)
    assert_matches_sql(second_df, shop, plain_sql.WAREHOUSE_FULL_REFRESH)


def test_open_warehouse_writes_no_files_and_rejects_catalog_conflicts(
    spark, warehouse, shop, awkward, tmp_path
):
    def collect_tables(wh):
        return {
            name: sorted(collect_rows(inventory.published(wh, name)), key=repr)
            for name in inventory.LAYERS
        }

    with pytest.raises(MissingTableError, match="no warehouse"):
        open_warehouse(spark, warehouse.root)
    build.refresh(warehouse.copy_raw_tables(shop))
    files_before = set(tmp_path.rglob("*.json")) | set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        reopened = open_warehouse(
            spark.newSession(), warehouse.root, f"later_{warehouse.schema_prefix}"
        )
    assert (
        set(tmp_path.rglob("*.json")) | set(tmp_path.rglob("*.parquet")) == files_before
    )

    other_warehouse = Warehouse.fresh(spark).link_raw_tables(awkward)
    other_warehouse.replace("marts.a_table_of_its_own", spark.range(1))
    with pytest.raises(NameTakenError):
        open_warehouse(spark, other_warehouse.root, reopened.schema_prefix)
    assert not spark.catalog.tableExists(
        reopened.catalog_name("marts.a_table_of_its_own")
    )
    assert collect_tables(reopened) == collect_tables(warehouse)


def test_add_storefront_is_idempotent_across_batches_and_interruptions(
    spark, warehouse, awkward
):
    build.refresh(warehouse.link_raw_tables(awkward))
    landed_df = read_input(spark, awkward, "landed_records")
    add_storefront(warehouse, landed_df.filter("landed_at >= '2024-03-10'"))
    with stopped_before_publishing("audit.loaded_records"):
        add_storefront(warehouse, landed_df)
    for _ in range(2):
        add_storefront(warehouse, landed_df)
    for name, expected_sql in plain_sql.COMBINED_RAW_TABLES.items():
        assert_matches_sql(warehouse.read(f"raw.{name}"), awkward, expected_sql)


def test_interleaved_updates_appends_and_storefront_loads_match_full_refresh(
    spark, warehouse, awkward
):
    changes_df, landed_df = (
        read_input(spark, awkward, name)
        for name in ("raw_order_changes", "landed_records")
    )
    build.refresh(warehouse.link_raw_tables(awkward))
    apply_order_changes(warehouse, changes_df.filter("change_id % 2 = 0"))
    add_storefront(warehouse, landed_df.filter("landed_at < '2024-03-10'"))
    assert warehouse.table("raw.raw_orders").current().partition_by == "order_month"
    load_new_files(warehouse, landed_df)
    build.refresh(warehouse, resume=True)
    apply_order_changes(warehouse, changes_df.filter("change_id % 2 = 1"))
    incremental_totals = collect_rows(inventory.control_totals(warehouse))
    build.refresh(warehouse)
    assert_same_rows(inventory.control_totals(warehouse), incremental_totals)


def test_data_dictionary_lists_every_column_with_build_metadata(warehouse, shop):
    for _ in range(2):
        build.refresh(warehouse.link_raw_tables(shop))
    entries = {
        (row.table_name, row.column_name): row
        for row in write_dictionary(warehouse).collect()
    }
    assert (
        len(entries) == 116 and len({row.description for row in entries.values()}) == 18
    )
    assert sum(
        len(row.tests.split(",")) for row in entries.values() if row.tests
    ) == len(DATA_TESTS)
    assert entries["stg_orders", "order_status"][5:] == (
        "raw_orders",
        "accepted_values,not_null",
        6,
        0,
    )
    assert entries["stg_products", "product_category_name"][5:] == (
        "raw_category_translation,raw_products",
        None,
        3,
        1,
    )
    price_entry = entries["raw_order_items", "price"]
    assert (price_entry.schema_name, price_entry.data_type, price_entry.depends_on) == (
        "raw",
        "decimal(10,2)",
        None,
    )


def test_failing_custom_data_test_blocks_downstream_models(spark, warehouse, shop):
    custom_tests = parse_tests(CUSTOM_TESTS_TOML)
    result = build.build(
        warehouse.link_raw_tables(shop), tests=[*DATA_TESTS, *custom_tests]
    )
    blocking_models = [name for name, model in result.models.items() if model.blocks]
    assert blocking_models == ["dim_products", "mart_category_performance"]
    assert_same_rows(
        result.test_report(spark, custom_tests).select(
            "test_name", "n_failing", "status"
        ),
        [
            ("unique", 1, "warn"),
            ("relationship", 1, "warn"),
            ("short_names", 1, "error"),
            ("accepted_values", None, "skipped"),
        ],
    )


def test_data_test_with_unknown_model_or_cyclic_dependency_is_rejected_before_build(
    warehouse,
):
    with pytest.raises(ValueError, match="not a model"):
        build.build(
            warehouse,
            tests=[sql_test("stg_orders", "typo", "SELECT * FROM {stg_order}")],
        )
    with pytest.raises(CycleError):
        build.build(
            warehouse,
            tests=[sql_test("stg_orders", "too_early", "SELECT * FROM {dim_date}")],
        )
