"""Test that incremental updates match a full rebuild regardless of batching, batch order or interruptions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from orderloom.incremental import customers, orders, plain_sql, restatement
from orderloom.models.plain_sql import MART_MONTHLY_REVENUE, MODELS, over
from orderloom.models.registry import TABLES
from orderloom.models.staging import StagingModels
from orderloom.plans.build import build, build_quarantined, refresh
from orderloom.plans.update import apply_order_changes
from orderloom.quality.audit import audit
from orderloom.sources.inputs import read_input
from orderloom.sources.tables import Table
from tests.shop import make_change, make_order, make_shop_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stopped_before_publishing,
    write_tables,
)


def test_merge_is_atomic_and_independent_of_batching(spark, warehouse, awkward):
    changes_df = read_input(spark, awkward, "raw_order_changes")
    table = orders.write_snapshot(
        warehouse.table(orders.ORDERS_TABLE), read_input(spark, awkward, "raw_orders")
    )
    snapshot = collect_rows(table.read())
    with stopped_before_publishing(table.name):
        orders.merge_changes(table, changes_df)
    assert_same_rows(table.read(), snapshot)

    for batch_filter in ("is_deleted", "change_id >= 100", "change_id < 200"):
        orders.merge_changes(table, changes_df.filter(batch_filter))
    merged_df = orders.exclude_deleted(table.read()).select(
        *orders.ORDER_COLUMNS, "last_change_id"
    )
    assert_matches_sql(merged_df, awkward, plain_sql.ORDERS_CHANGE_MERGE)


def test_monthly_mart_update_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, awkward
):
    staging = StagingModels(spark, awkward)
    mart = warehouse.table("marts.mart_monthly_revenue")
    mart.replace(restatement.compute_monthly_revenue(staging.orders, staging.items))
    latest_changes_df = orders.get_latest_changes(staging.raw("raw_order_changes"))
    for _ in range(2):
        restatement.update_monthly_mart(
            mart, latest_changes_df, staging.orders, staging.items
        )
        assert_matches_sql(
            mart.read(),
            awkward,
            over(MART_MONTHLY_REVENUE, raw_orders=plain_sql.ORDERS_CHANGE_MERGE),
        )


def test_update_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    changes = [
        make_change(
            1,
            "2024-03-02",
            make_order(
                "no_promise", "c3", "delivered", "2024-04-01 10:00", "2024-04-03 10:00"
            ),
        ),
        make_change(2, "2024-03-02", {"order_id": "no_date"}, is_deleted=True),
        make_change(
            3, "2024-03-03", make_order("not_yet_known", "c1", "delivered", None)
        ),
    ]
    data_dir = write_tables(
        tmp_path / "data", **make_shop_tables(), raw_order_changes=changes
    )
    refresh(warehouse.link_raw_tables(data_dir))
    fact_table = warehouse.table("marts.fct_order_items")
    changes_df = read_input(spark, data_dir, "raw_order_changes")
    partitions_before = fact_table.current().folders

    with stopped_before_publishing("marts.mart_monthly_revenue"):
        apply_order_changes(warehouse, changes_df)
    apply_order_changes(warehouse, changes_df)

    assert {
        month
        for month, _ in partitions_before.items() & fact_table.current().folders.items()
    } == {"2024-01-01", "2024-03-01"}
    assert_same_rows(
        warehouse.read("marts.mart_monthly_revenue").select(
            "order_month", "total_revenue"
        ),
        [(date(2024, 1, 1), Decimal("290.01")), (date(2024, 4, 1), 100), (None, 8)],
    )
    for name in ("dim_date", "mart_category_performance", "mart_delivery_performance"):
        rebuild_sql = over(MODELS[name], raw_orders=plain_sql.ORDERS_CHANGE_MERGE)
        assert_matches_sql(warehouse.read(f"marts.{name}"), data_dir, rebuild_sql)


@pytest.mark.parametrize("rebuild", [refresh, build_quarantined])
def test_incremental_update_matches_full_rebuild(spark, warehouse, sample, rebuild):
    rebuild(warehouse.link_raw_tables(sample))
    changes_df = read_input(spark, sample, "raw_order_changes")
    with stopped_before_publishing("raw.raw_orders"):
        apply_order_changes(warehouse, changes_df.filter("change_id % 2 = 0"))
    for batch_filter in ("change_id % 2 = 0", "change_id % 2 = 1"):
        apply_order_changes(warehouse, changes_df.filter(batch_filter))

    current_orders_sql = (
        f"SELECT * EXCLUDE (last_change_id) FROM ({plain_sql.ORDERS_CHANGE_MERGE})"
    )
    assert_matches_sql(
        warehouse.read("raw.raw_orders").select(orders.ORDER_COLUMNS),
        sample,
        current_orders_sql,
    )
    assert audit(warehouse).filter("check_name = 'fact_orphans'").first().observed == 0
    tables = [
        table
        for table in warehouse.tables()
        if table.name.startswith(("marts.", "clean."))
    ]
    versions = [table.version_number() for table in tables]
    updated_dfs = [table.read() for table in tables]
    refresh(warehouse, resume=True)
    assert [table.version_number() for table in tables] == versions and len(
        tables
    ) >= len(TABLES)
    rebuild(warehouse)
    for table, df in zip(tables, updated_dfs, strict=True):
        assert_same_rows(df.select(table.read().columns), collect_rows(table.read()))


def test_subsequent_update_reads_only_affected_fact_partitions_for_marts(
    spark, warehouse, tmp_path
):
    changes = [
        make_change(
            n,
            f"2024-03-0{n}",
            make_order("no_date", "c4", "delivered", f"2024-02-0{n} 10:00"),
        )
        for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data", **make_shop_tables(), raw_order_changes=changes
    )
    build(warehouse.link_raw_tables(data_dir))
    changes_df = read_input(spark, data_dir, "raw_order_changes")
    apply_order_changes(warehouse, changes_df.filter("change_id = 1"))
    with patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as mock_read:
        apply_order_changes(warehouse, changes_df.filter("change_id = 2"))
    months_read = [
        call.args[1:]
        for call in mock_read.call_args_list
        if call.args[0].name == "marts.fct_order_items"
    ]
    # The first read selects only order IDs, to find the changed orders' previous month partitions.
    assert months_read[1:] == [({"2024-02-01"},)] * 4


def test_customer_upsert_is_idempotent(spark, warehouse, awkward):
    table = warehouse.table(customers.CUSTOMERS_TABLE).replace(
        read_input(spark, awkward, "raw_customers")
    )
    landed_df = read_input(spark, awkward, "landed_records")
    first_result = collect_rows(customers.upsert_customers(warehouse, landed_df))
    version = table.version_number()
    assert_same_rows(
        customers.upsert_customers(warehouse, landed_df),
        [(*row[:-1], "unchanged") for row in first_result],
    )
    assert table.version_number() == version
    rejects = collect_rows(
        warehouse.read(customers.REJECTS_TABLE).select("record_text", "reject_reason")
    )
    assert (",u2,01000,Town,xa", "bad_value") in rejects
