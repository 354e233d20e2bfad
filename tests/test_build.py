"""Test quality gates, quarantine, restarts and sampling at the warehouse level."""

from __future__ import annotations

import math
from unittest.mock import patch

from orderloom.ingest import landed
from orderloom.models import plain_sql, registry
from orderloom.operators.joins import is_large
from orderloom.plans import build, sampling
from orderloom.plans.end_to_end import run_landed_to_metrics
from orderloom.plans.queries import dev_warehouse_sample
from orderloom.quality import data_tests, quarantine
from orderloom.quality.plain_sql import VALIDATED_TABLES
from orderloom.sources.inputs import read_input, read_inputs
from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.warehouse import Warehouse
from tests.shop import make_order_item, make_order, make_shop_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    stopped_before_publishing,
    write_tables,
)

ORDER_ITEM_DOWNSTREAM_MODELS = {
    "fct_order_items",
    *(model.name for model in registry.REPORTING_MARTS),
}


def get_table_versions(warehouse):
    return {
        name: warehouse.table(model.table_name).version_number()
        for name, model in registry.TABLES.items()
    }


def test_errors_skip_only_downstream_models_and_warnings_do_not_block(
    warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **make_shop_tables())
    first = build.build(warehouse.link_raw_tables(data_dir))
    assert (first.passed, first.n_warnings, first.models["stg_orders"].status) == (
        True,
        1,
        "warned",
    )
    assert warehouse.read(build.TEST_RESULTS_TABLE).count() == 34

    append_parquet_file(
        data_dir, "raw_order_items", [make_order_item("late", 2, "lamp", "-1", "0")]
    )
    second = build.build(warehouse)
    assert (second.passed, second.models["stg_order_items"].status) == (False, "failed")
    assert {
        name for name, model in second.models.items() if model.status == "skipped"
    } == ORDER_ITEM_DOWNSTREAM_MODELS
    assert get_table_versions(warehouse) == {
        name: 1 if name in ORDER_ITEM_DOWNSTREAM_MODELS else 2
        for name in registry.TABLES
    }
    assert warehouse.read("marts.fct_order_items").count() == 6
    tested_models = {
        test.model_name for test in warehouse.read(build.TEST_RESULTS_TABLE).collect()
    }
    assert tested_models == set(registry.MODEL_NAMES) - ORDER_ITEM_DOWNSTREAM_MODELS


def test_missing_customer_fails_only_delivery_mart(warehouse, tmp_path):
    tables = make_shop_tables()
    tables["raw_orders"].append(
        make_order("not_yet_known", "nobody", "delivered", "2024-01-01", "2024-01-02")
    )
    result = build.build(
        warehouse.link_raw_tables(write_tables(tmp_path / "data", **tables))
    )
    assert [name for name, model in result.models.items() if model.blocks] == [
        "mart_delivery_performance"
    ]


def test_selected_model_is_built_with_upstream_dependencies(warehouse, shop):
    result = build.build(warehouse.link_raw_tables(shop), ["dim_customers"])
    assert list(result.models) == ["stg_customers", "dim_customers"]
    assert sum(get_table_versions(warehouse).values()) == 1


def test_build_uses_actual_size_of_batch_loaded_raw_tables(spark, warehouse, shop):
    warehouse.table("raw.raw_orders").append(read_input(spark, shop, "raw_orders"), 0)
    session = spark.newSession()
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    session.conf.unset(shuffle_partitions_key)
    with patch("orderloom.session.INPUT_BYTES_PER_TASK", 10):
        result = build.build(
            Warehouse(session, warehouse.root, warehouse.schema_prefix),
            ["stg_orders"],
            tests=(),
        )
    assert not is_large(result.models["stg_orders"].rows, "order_id")
    assert int(session.conf.get(shuffle_partitions_key)) > 100


def test_end_to_end_run_fails_on_ledger_write_error_and_recovers_on_rerun(
    spark, warehouse, sample
):
    landed_df = read_input(spark, sample, "landed_records")
    with stopped_before_publishing(landed.LOADED_FILES_TABLE):
        run_landed_to_metrics(warehouse, landed_df)
    assert run_landed_to_metrics(warehouse, landed_df).first().build_passed
    n_loaded = sum(
        file.n_loaded for file in warehouse.read(landed.LOADED_FILES_TABLE).collect()
    )
    assert (
        n_loaded
        == sum(warehouse.read(f"raw.{name}").count() for name in RAW_TABLES)
        > 0
    )


def test_resumed_refresh_rebuilds_only_missing_or_stale_tables(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **make_shop_tables())
    with stopped_before_publishing("marts.mart_monthly_revenue"):
        build.refresh(warehouse.link_raw_tables(data_dir))
    assert not warehouse.table("marts.mart_monthly_revenue").exists()

    restarted = Warehouse(
        spark.newSession(), warehouse.root, f"again_{warehouse.schema_prefix}"
    )
    for _ in range(2):
        build.refresh(restarted, resume=True)
        assert get_table_versions(restarted) == dict.fromkeys(registry.TABLES, 1)

    append_parquet_file(
        data_dir, "raw_order_items", [make_order_item("late", 2, "lamp", "1", "0")]
    )
    build.refresh(restarted, resume=True)
    assert get_table_versions(restarted) == {
        name: 2 if name in ORDER_ITEM_DOWNSTREAM_MODELS else 1
        for name in registry.TABLES
    }
    assert_matches_sql(
        restarted.read("marts.mart_monthly_revenue"),
        data_dir,
        plain_sql.MART_MONTHLY_REVENUE,
    )


def test_quarantine_splits_valid_and_invalid_rows_idempotently(warehouse, awkward):
    for _ in range(2):
        quarantine.quarantine_raw_tables(warehouse.link_raw_tables(awkward))
    for name, validated_sql in VALIDATED_TABLES.items():
        clean_sql = (
            f"SELECT * EXCLUDE (outcome) FROM ({validated_sql}) WHERE outcome = 'kept'"
        )
        assert_matches_sql(warehouse.read(f"clean.{name}"), awkward, clean_sql)
        quarantined_rows = fetch_sql_rows(
            awkward, f"FROM ({validated_sql}) WHERE outcome <> 'kept'"
        )
        assert_same_rows(warehouse.read(f"quarantine.{name}"), quarantined_rows)


def test_data_test_failures_are_stored_and_logged_by_severity(spark, warehouse, caplog):
    failures_df = spark.range(2)
    assert (
        data_tests.store_test_failures(
            warehouse, data_tests.NO_NEGATIVE_PRICES, failures_df
        )[0]
        == "error"
    )
    assert (
        data_tests.store_test_failures(
            warehouse, data_tests.DELIVERED_HAS_DATE, failures_df
        )[0]
        == "warn"
    )
    assert [
        record.levelname
        for record in caplog.records
        if record.name == data_tests.__name__
    ] == ["ERROR", "WARNING"]
    assert (
        data_tests.store_test_failures(
            warehouse, data_tests.NO_NEGATIVE_PRICES, failures_df.limit(0)
        )[0]
        == "pass"
    )


def test_sample_contains_ten_percent_of_orders_with_all_related_rows(spark, data_dir):
    order_summary_sql = """
        SELECT order_id, count(*),
               (SELECT count(*) FROM raw_order_items WHERE order_id = own.order_id),
               (SELECT count(*) FROM raw_payments WHERE order_id = own.order_id),
               coalesce(bool_or(customer_id IN (SELECT customer_id FROM raw_customers)), false)
        FROM raw_orders AS own GROUP BY order_id
    """
    all_rows = fetch_sql_rows(data_dir, order_summary_sql)
    sampled_rows = collect_rows(dev_warehouse_sample(spark, data_dir))
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        all_rows
    )
    assert (
        abs(len(sampled_rows) - len(all_rows) / 10)
        <= 1.5 * math.sqrt(len(all_rows)) + 1
    )


def test_sample_contains_exactly_the_referenced_rows_and_is_stable_on_subsets(
    spark, warehouse, awkward
):
    raw = read_inputs(spark, awkward, RAW_TABLES)
    sampling.write_sample(raw, warehouse)
    sampled = {name: warehouse.read(f"raw.{name}") for name in RAW_TABLES}

    def collect_keys(df, column):
        return set(collect_rows(df.select(column)))

    for child, parent, key in (
        ("raw_orders", "raw_customers", "customer_id"),
        ("raw_order_items", "raw_products", "product_id"),
    ):
        assert collect_keys(sampled[parent], key) == collect_keys(
            sampled[child], key
        ) & collect_keys(raw[parent], key)
    assert_same_rows(
        sampled["raw_category_translation"],
        collect_rows(raw["raw_category_translation"]),
    )

    sampling.write_sample(
        raw | {"raw_orders": raw["raw_orders"].filter("order_id < 'o2'")}, warehouse
    )
    assert_same_rows(
        warehouse.read("raw.raw_orders"),
        collect_rows(sampled["raw_orders"].filter("order_id < 'o2'")),
    )
