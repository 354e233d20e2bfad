"""Small incremental updates avoid shuffling unaffected rows and still match a full rebuild."""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from orderloom.operators import joins, sieve
from orderloom.plans import build
from orderloom.plans.storefronts import add_storefront
from orderloom.plans.update import apply_order_changes
from orderloom.sources.inputs import read_input, create_local_df
from orderloom.sources.merge import merge_into
from orderloom.sources.warehouse import Warehouse
from tests.shop import make_order
from tests.support import assert_same_rows, recorded_stages, collect_rows, write_tables

N_ORDERS, LINES_PER_ORDER = 500, 8
FACT_TABLE = "marts.fct_order_items"


@pytest.fixture
def large_warehouse(spark, tmp_path, monkeypatch):
    """Return a warehouse that treats every table as large, with automatic broadcast joins disabled."""
    monkeypatch.setattr(joins, "MIN_KEY_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(
        session, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}_"
    )


def write_sales_tables(base_dir, extra_orders=(), **tables):
    orders = [
        make_order(f"o{n}", f"c{n}", "delivered", f"2024-0{1 + n % 3}-06 10:00")
        for n in range(N_ORDERS)
    ]
    line = {"product_id": "p", "price": Decimal(5), "freight_value": Decimal(1)}
    lines = [
        {"order_id": f"o{n}", "order_item_id": i, **line}
        for n in range(N_ORDERS)
        for i in range(LINES_PER_ORDER)
    ]
    return write_tables(
        base_dir / "data",
        raw_orders=[*orders, *extra_orders],
        raw_order_items=lines,
        **tables,
    )


def assert_fact_matches_rebuild(warehouse):
    updated_rows = collect_rows(warehouse.read(FACT_TABLE))
    build.refresh(warehouse, ["fct_order_items"])
    assert_same_rows(warehouse.read(FACT_TABLE), updated_rows)


@pytest.mark.parametrize(
    ("n_words", "partition_by"), [(1, "part"), (2**20, "part"), (2**20, None)]
)
def test_merge_is_exact_regardless_of_bloom_filter_saturation(
    large_warehouse, monkeypatch, n_words, partition_by
):
    monkeypatch.setattr(sieve, "_N_WORDS", n_words)
    spark = large_warehouse.spark
    target_rows = [(key, 1) for key in (None, *range(200))] * 2
    source_rows = [(key, 2) for key in (None, *range(170, 230))]
    table = large_warehouse.table("live.rows").replace(
        create_local_df(spark, target_rows, "key long, part int"), partition_by
    )
    merge_into(
        table,
        create_local_df(spark, source_rows, "key int, part int"),
        ["key"],
        partition_by,
    )
    assert_same_rows(table.read(), [(key, 1) for key in range(170)] * 2 + source_rows)


def test_add_storefront_recomputes_only_affected_lines(large_warehouse, tmp_path):
    # Synthetic records, each affecting a different existing order.
    csv_rows = {
        "orders": "o1,c1,canceled,2023-05-01 10:00:00,,,,",
        "order_items": "o2,9,p,s,2024-02-04 16:13:21,136.00,10.80",
        "payments": "o3,voucher,1,27.86",
        "customers": "c4,person,12345,town,XY",
    }
    metadata = {"record_no": 1, "landed_at": datetime(2024, 4, 1)}
    records = [
        {"file_name": name, "extract_name": name, "record_text": text, **metadata}
        for name, text in csv_rows.items()
    ]
    data_dir = write_sales_tables(
        tmp_path,
        [make_order("o2", "c2", "delivered", "2024-03-06 10:00")],
        landed_records=records,
    )
    build.refresh(large_warehouse.link_raw_tables(data_dir))
    rows_before = set(collect_rows(large_warehouse.read(FACT_TABLE)))
    with recorded_stages(large_warehouse.spark) as stages:
        add_storefront(
            large_warehouse,
            read_input(large_warehouse.spark, data_dir, "landed_records"),
        )
    assert {
        row[0]
        for row in set(collect_rows(large_warehouse.read(FACT_TABLE))) - rows_before
    } == {"o1", "o2", "o3", "o4"}
    # One large shuffle remains because the category mart still joins every line to its product.
    assert (
        sum(
            stage.shuffleWriteRecords() > N_ORDERS * LINES_PER_ORDER / 2
            for stage in stages
        )
        == 1
    )
    assert_fact_matches_rebuild(large_warehouse)


def test_first_update_shuffles_full_order_rows_only_to_partition_by_month(
    large_warehouse, tmp_path
):
    timestamps = dict.fromkeys(("changed_at", "received_at"), datetime(2024, 4, 1))
    change = {
        **make_order("o1", "c1", "canceled", "2023-05-01 10:00"),
        **timestamps,
        "change_id": 1,
        "is_deleted": False,
    }
    n_empty = 2 * N_ORDERS * LINES_PER_ORDER
    empty_orders = [
        make_order(order_id, "c", "created", "2024-01-06 10:00")
        for order_id in (None, *map(str, range(n_empty)))
    ]
    data_dir = write_sales_tables(
        tmp_path, empty_orders + empty_orders[:2], raw_order_changes=[change]
    )
    build.refresh(large_warehouse.link_raw_tables(data_dir))
    with recorded_stages(large_warehouse.spark) as stages:
        apply_order_changes(
            large_warehouse,
            read_input(large_warehouse.spark, data_dir, "raw_order_changes"),
        )
    # One shuffle partitions the orders by month; the other carries only order IDs, to find duplicates.
    assert sum(stage.shuffleWriteRecords() >= n_empty for stage in stages) == 2
    assert large_warehouse.read("raw.raw_orders").count() == N_ORDERS + len(
        empty_orders
    )
    assert_fact_matches_rebuild(large_warehouse)
