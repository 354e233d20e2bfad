"""Streaming results are independent of batching, arrival order, redelivery and restarts."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.ingest.plain_sql import LOADED_TABLES
from orderloom.models.plain_sql import MART_MONTHLY_REVENUE
from orderloom.quality.plain_sql import IS_ACCEPTED
from orderloom.sources.inputs import stream_input
from orderloom.sources.tables import Table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import (
    changes,
    landing,
    plain_sql,
    queries,
    revenue,
    reviews,
    sessions,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.shop import (
    parse_timestamp,
    make_change,
    make_order_item,
    make_order,
    make_shop_tables,
)
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    stopped_before_publishing,
    write_tables,
)

CHANGE_FEED_INPUTS = ["raw_order_changes"]

# For each stream: its streaming input tables, the table that a micro-batch writes last, and the reference SQL.
STREAMS = {
    queries.stream_raw_load: (
        ["landed_records"],
        landing.LOADED_RECORDS_TABLE,
        plain_sql.LOAD_PROGRESS,
    ),
    queries.stream_orders_current: (
        CHANGE_FEED_INPUTS,
        changes.ORDER_STATES_TABLE,
        plain_sql.ORDER_STATES,
    ),
    queries.stream_hourly_status_counts: (
        CHANGE_FEED_INPUTS,
        changes.HOURLY_COUNTS_TABLE,
        plain_sql.HOURLY_STATUS_COUNTS,
    ),
    queries.stream_late_delivery_alerts: (
        CHANGE_FEED_INPUTS,
        changes.ALERTS_TABLE,
        plain_sql.LATE_DELIVERY_ALERTS,
    ),
    queries.stream_order_quality_monitor: (
        CHANGE_FEED_INPUTS,
        changes.TEST_COUNTS_TABLE,
        plain_sql.CHANGE_QUALITY_BY_DAY,
    ),
    queries.stream_monthly_revenue: (
        ["raw_order_items"],
        revenue.MONTHLY_REVENUE_TABLE,
        MART_MONTHLY_REVENUE,
    ),
    queries.stream_checkout_sessions: (
        ["raw_orders"],
        sessions.SESSIONS_TABLE,
        plain_sql.CHECKOUT_SESSIONS,
    ),
    queries.stream_delivery_review_match: (
        ["raw_orders", "raw_reviews"],
        reviews.MATCHES_TABLE,
        plain_sql.DELIVERY_REVIEWS,
    ),
}

IS_CLEAN = f"(is_deleted OR ({IS_ACCEPTED}) IS TRUE)"
ADDITIONAL_OUTPUT_TABLES = {
    queries.stream_raw_load: {
        f"raw.{name}": sql for name, sql in LOADED_TABLES.items()
    },
    queries.stream_order_quality_monitor: {
        changes.CLEAN_CHANGES_TABLE: f"FROM raw_order_changes WHERE {IS_CLEAN}",
        changes.QUARANTINED_CHANGES_TABLE: f"""
            SELECT *, if(order_status IS NULL, 'null_status', 'bad_status') AS finding
            FROM raw_order_changes WHERE NOT {IS_CLEAN}
        """,
    },
}


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_reference_sql_after_failure_and_replay(
    spark, warehouse, tmp_path, stream
):
    input_names, last_written_table, expected_sql = STREAMS[stream]
    tables = generate_edge_case_tables(seed=11)
    data_dir = write_tables(
        tmp_path / "data",
        **(tables | {name: tables[name][0::3] for name in input_names}),
    )

    def append_batch(batch_index):
        for name in input_names:
            append_parquet_file(data_dir, name, tables[name][batch_index::3])

    def restart():
        return stream(
            spark, data_dir, Warehouse(spark, warehouse.root, warehouse.schema_prefix)
        )

    restart()
    append_batch(1)
    with stopped_before_publishing(last_written_table):
        restart()
    restart()

    # Simulate a crash just before the checkpoint commit, so Spark replays a batch that is already fully written.
    (commits_dir,) = tmp_path.glob("warehouse/*/*/_checkpoint/commits")
    for file_name in ("1", ".1.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)
    restart()

    append_batch(2)
    assert_matches_sql(restart(), data_dir, expected_sql)
    for name, sql in ADDITIONAL_OUTPUT_TABLES.get(stream, {}).items():
        assert_matches_sql(warehouse.read(name), data_dir, sql)


def test_late_arriving_order_merges_two_sessions(spark, warehouse, tmp_path):
    orders = [
        make_order("a", "c1", "created", "2024-01-31 23:00"),
        make_order("c", "c2", "created", "2024-02-01 01:00"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=orders,
        raw_customers=make_shop_tables()["raw_customers"],
    )
    assert queries.stream_checkout_sessions(spark, data_dir, warehouse).count() == 2
    append_parquet_file(
        data_dir,
        "raw_orders",
        [make_order("b", "c3", "created", "2024-02-01 00:00"), orders[0]],
    )
    merged_df = queries.stream_checkout_sessions(spark, data_dir, warehouse)
    assert_same_rows(
        merged_df,
        [
            (
                "regular",
                parse_timestamp("2024-01-31 23:00"),
                parse_timestamp("2024-02-01 01:00"),
                3,
            )
        ],
    )


def test_small_line_batch_avoids_full_shuffle_of_orders_and_history(
    spark, warehouse, tmp_path
):
    order_ids = [f"{number:032x}" for number in range(20_000)]
    orders = [
        make_order(order_id, "c1", "delivered", "2024-01-01") for order_id in order_ids
    ]
    lines = [make_order_item(order_id, 1, "lamp", "1", "0") for order_id in order_ids]
    data_dir = write_tables(tmp_path / "data", raw_orders=orders, raw_order_items=lines)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    warehouse = Warehouse(session, warehouse.root, warehouse.schema_prefix)
    queries.stream_monthly_revenue(session, data_dir, warehouse)
    append_parquet_file(data_dir, "raw_order_items", lines[:3])
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        month = queries.stream_monthly_revenue(session, data_dir, warehouse).first()
    plans = "".join(
        call.args[0]._df._jdf.queryExecution().sparkPlan().toString()
        for call in write_spy.call_args_list
    )
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plans)) == {"BroadcastHashJoin"}
    assert (month.n_orders, month.total_revenue) == (20_000, 20_003)


def test_change_batch_reads_only_affected_day_partitions(spark, warehouse, tmp_path):
    feed = [
        make_change(
            day, f"2024-03-{day:02}", make_order(f"o{day}", "c1", "created", None)
        )
        for day in range(1, 20)
    ]
    data_dir = write_tables(tmp_path / "data", raw_order_changes=feed)
    queries.stream_orders_current(spark, data_dir, warehouse)
    append_parquet_file(
        data_dir,
        "raw_order_changes",
        [make_change(99, "2024-03-06", make_order("o7", "c1", "approved", None))],
    )
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        changes.track_order_states(
            warehouse, stream_input(spark, data_dir, "raw_order_changes")
        ).awaitTermination()
    assert [call.args[1:] for call in read_spy.call_args_list] == [
        ({"2024-03-06", "2024-03-07"},)
    ] * 2
    assert warehouse.read(changes.ORDER_STATES_TABLE).count() == len(feed)


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    feed = generate_edge_case_tables(seed=11)["raw_order_changes"]
    data_dir = write_tables(tmp_path / "data", raw_order_changes=feed[:100])
    query = changes.monitor_change_quality(
        warehouse, stream_input(spark, data_dir, "raw_order_changes"), "1 second"
    )
    try:
        query.processAllAvailable()
        append_parquet_file(data_dir, "raw_order_changes", feed[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        changes.change_quality_by_day(warehouse),
        data_dir,
        plain_sql.CHANGE_QUALITY_BY_DAY,
    )
