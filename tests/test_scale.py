"""Properties of the executed plans that decide whether a job holds up on very large, skewed tables."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.analytics import queries as analytics
from orderloom.models import facts, marts
from orderloom.models.registry import build_warehouse_with
from orderloom.models.staging import StagingModels
from orderloom.operators import joins
from orderloom.operators.joins import hot_keys, lookup_join, null_safe_join, salted_join
from orderloom.sources.inputs import read_input
from orderloom.streaming.redeliveries import deduplicate_batch
from tests.shop import make_order, make_shop_tables
from tests.support import assert_same_rows, collect_rows, write_tables

# Thresholds scaled down so that a few megabytes behave like terabytes.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(rows):
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def cluster(spark):
    session = spark.newSession()
    for name, value in LARGE_CLUSTER_SETTINGS.items():
        session.conf.set(name, value)
    return session


def test_exact_copies_and_null_keys_are_found_and_joined_by_many_tasks(cluster):
    n_rows = 1_200_000
    rows = cluster.range(0, n_rows, 1, 32).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    hot = hot_keys(rows, "key")
    assert set(hot) == {-1, None}
    joined = salted_join(
        rows, cluster.range(-1, n_rows).toDF("key"), "key", hot, "left"
    )
    rows_per_task = (
        joined.select(spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    assert rows_per_task.sum() == n_rows
    assert rows_per_task.max() < n_rows / 10


@pytest.mark.parametrize(
    ("join", "on"), [(lookup_join, "key"), (null_safe_join, ["key"])]
)
def test_a_key_with_a_third_of_the_rows_is_joined_by_many_tasks(cluster, join, on):
    n_rows = 150_000
    rows = cluster.range(0, n_rows, 1, 16).selectExpr(
        "string(if(id % 3 = 0, -1, id)) AS key", "sha(string(id)) AS pad"
    )
    joined = join(rows, rows.groupBy("key").count(), on).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = joined.toArrow().to_pandas().task.value_counts()
    assert rows_per_task.sum() == n_rows
    assert rows_per_task.max() < n_rows / 20


def test_the_fact_shuffles_each_input_once_and_the_orders_once_more(
    cluster, sample, plan_of
):
    staged = StagingModels(cluster, sample)
    plan = plan_of(
        facts.line_fact(staged.items, staged.orders, staged.payments, staged.customers)
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 5


def test_a_flood_on_one_order_changes_nothing_for_another_with_conflicting_rows(
    spark, tmp_path
):
    tables = make_shop_tables()
    tables["raw_orders"] += [
        make_order("overnight", "c1", "canceled", "2024-01-06 23:59"),
        *tables["raw_orders"][1:2] * 9,
    ]
    staged = StagingModels(spark, write_tables(tmp_path, **tables))
    usual = facts.line_fact(
        staged.items, staged.orders, staged.payments, staged.customers
    )
    with patch.multiple(joins, HOT_KEY_ROWS=5, SAMPLED_SHARE=1.0, MIN_KEY_BYTES=0):
        flooded = facts.line_fact(
            staged.items, staged.orders, staged.payments, staged.customers
        )
    assert usual.where("order_status = 'canceled'").count() == 2
    assert_same_rows(flooded, collect_rows(usual))


def test_a_mart_reads_only_the_columns_and_rows_it_needs(spark, sample, plan_of):
    plan = plan_of(marts.monthly_revenue_from_staging(StagingModels(spark, sample)))
    columns = {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert columns == {
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "price",
        "freight_value",
    }
    assert "EqualTo(order_status,delivered)" in plan


def test_one_month_of_the_fact_is_read_without_the_others(spark, shop, plan_of):
    fact = build_warehouse_with(spark, shop, "fct_order_items").catalog_name(
        "marts.fct_order_items"
    )
    assert re.search(
        r"PartitionFilters: .*2024-01-01",
        plan_of(spark.table(fact).where("order_month = '2024-01-01'")),
    )


def test_a_ranking_is_cut_to_its_top_rows_before_the_shuffle(spark, shop, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        analytics.top_products_per_category(spark, shop)
    )


def test_a_batch_looks_for_redeliveries_only_in_its_own_period(
    spark, warehouse, shop, plan_of
):
    orders = read_input(spark, shop, "raw_orders")
    time = "order_purchase_timestamp"
    log = warehouse.table("live.orders").append(orders, 0)
    assert f"GreaterThanOrEqual({time},2024-01-06T23:59)" in plan_of(
        deduplicate_batch(log, orders, 1, ["order_id"], time)
    )
