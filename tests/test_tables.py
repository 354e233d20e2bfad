"""Tests for table storage, merges, and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from orderloom.session import apply_defaults
from orderloom.sources import scratch
from orderloom.sources.inputs import read_input, create_local_df
from orderloom.sources.merge import merge_into
from tests.support import assert_same_rows, stopped_before_publishing


@pytest.fixture
def stock(spark):
    return lambda *rows: create_local_df(
        spark, rows, "item string, amount int, aisle int"
    )


@pytest.mark.parametrize("partition_by", [None, "aisle"])
def test_table_and_catalog_entry_change_only_on_publish(
    spark, warehouse, stock, partition_by
):
    table = warehouse.table("shop.stock").replace(
        stock(("a", 1, 1), ("b", 2, None)), partition_by
    )
    snapshot_df = table.read()
    with stopped_before_publishing(table.name):
        table.replace(stock(("c", 3, 1)), partition_by)
    for df in (table.read(), spark.table(warehouse.catalog_name(table.name))):
        assert_same_rows(df, [("a", 1, 1), ("b", 2, None)])

    table.replace(table.read().filter("amount > 1"), partition_by)
    assert_same_rows(spark.table(warehouse.catalog_name(table.name)), [("b", 2, None)])
    assert snapshot_df.count() == 2

    table.replace(table.read().drop("amount"), partition_by)
    assert_same_rows(spark.table(warehouse.catalog_name(table.name)), [("b", None)])


def test_merge_moves_and_deletes_rows_without_rewriting_other_partitions(
    warehouse, stock
):
    table = warehouse.table("shop.stock").replace(
        stock(("a", 1, 1), ("b", 2, 2), (None, 3, 3), ("d", 4, 3)), "aisle"
    )
    folders_before = table.current().folders
    merge_into(
        table,
        stock(("b", 5, None)),
        ["item"],
        "aisle",
        remove=stock(("b", 0, 0), (None, 0, 0)),
    )
    assert_same_rows(table.read(), [("a", 1, 1), ("b", 5, None), ("d", 4, 3)])
    assert (
        table.current().folders["1"] == folders_before["1"]
        and "2" not in table.current().folders
    )
    assert sorted(warehouse.unused_folders()) == [
        folders_before["2"],
        folders_before["3"],
    ]


def test_replace_partitions_rejects_rows_outside_target_partitions(warehouse, stock):
    table = warehouse.table("shop.stock").replace(
        stock(("a", 1, 1), ("b", 2, 2)), "aisle"
    )
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(stock(("c", 3, 2)), {"1"})


def test_replayed_batch_overwrites_previous_attempt(warehouse, stock):
    table = warehouse.table("shop.stock")
    for batch_id, item in ((0, "a"), (1, "lost"), (1, "b")):
        table.append(stock((item, 1, 1)), batch_id)
    assert_same_rows(table.read(), [("a", 1, 1), ("b", 1, 1)])
    assert_same_rows(table.read_batches([1]), [("b", 1, 1)])
    assert len(warehouse.unused_folders()) == 1


def test_append_preserves_rows_and_columns_and_adds_one_catalog_partition(
    spark, warehouse, stock
):
    table = warehouse.table("shop.stock").replace(stock(("old", 1, 1)))
    table.append(stock(("first", 2, 2)).drop("aisle"), 0)
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        table.append(stock(("second", 3, 3)), 1)
    statements = " ".join(call.args[0] for call in sql_spy.call_args_list)
    assert "DROP" not in statements and statements.count("PARTITION (") == 1
    published_df = spark.table(warehouse.catalog_name(table.name))
    assert_same_rows(
        published_df, [("old", 1, 1, -1), ("first", 2, None, 0), ("second", 3, 3, 1)]
    )


def test_linked_file_rows_remain_visible_to_sql_after_append(spark, warehouse, sample):
    table = warehouse.link_raw_tables(sample, ["raw_products"]).table(
        "raw.raw_products"
    )
    n_linked = table.read().count()
    table.append(table.read().limit(1), 0)
    assert spark.table(warehouse.catalog_name(table.name)).count() == n_linked + 1


@pytest.mark.parametrize("is_external", [False, True])
def test_unowned_table_with_same_name_is_not_overwritten(
    spark, warehouse, stock, tmp_path, is_external
):
    name = warehouse.catalog_name("shop.stock")
    options = {"path": str(tmp_path / "theirs")} if is_external else {}
    stock(("theirs", 1, 1)).write.saveAsTable(name, **options)
    existing_table = spark.catalog.getTable(name)
    with pytest.raises(ValueError, match="belongs to something else"):
        warehouse.replace("shop.stock", stock(("ours", 1, 1)))
    assert spark.catalog.getTable(name) == existing_table


def test_scratch_data_uses_configured_checkpoint_dir_on_cluster(tmp_path):
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = f"{tmp_path}/"
    assert Path(scratch.make_unique_path(mock_spark, "step")).parent == tmp_path
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(mock_spark)


def test_materialized_files_are_deleted_on_context_exit(spark, stock):
    with scratch.materialized(spark, stock(("a", 1, 1))) as materialized_df:
        paths = [
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        ]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_apply_defaults_preserves_explicit_settings(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(conf_key, "false")
    assert apply_defaults(session).conf.get(conf_key) == "false"
    assert apply_defaults(spark.newSession()).conf.get(conf_key) == "true"


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, sample):
    configured_session = spark.newSession()
    default_session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    default_session.conf.unset(conf_key)
    with patch("orderloom.session.INPUT_BYTES_PER_TASK", 100):
        for session in (configured_session, default_session):
            read_input(session, sample, "raw_orders")
            read_input(session, sample, "raw_category_translation")
    assert (
        int(default_session.conf.get(conf_key))
        == Path(sample, "raw_orders.parquet").stat().st_size // 100
    )
    assert configured_session.conf.get(conf_key) == spark.conf.get(conf_key)
