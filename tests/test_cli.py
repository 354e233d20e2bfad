"""Test CLI commands, from loading to reporting, and their exit codes."""

from __future__ import annotations

import json

import pytest

from orderloom import cli
from orderloom.reporting.metrics import METRICS_FILE
from orderloom.sources.schemas import EXTRACTS
from tests.awkward_tables import format_csv_record
from tests.shop import make_order_item, make_shop_tables


@pytest.fixture
def command(warehouse):
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]
    return lambda *args: cli.main([*map(str, args), *warehouse_args])


def write_csv_files(output_dir, tables):
    for name, schema in EXTRACTS.items():
        records = [schema.names, *(row.values() for row in tables[f"raw_{name}"])]
        (output_dir / f"{name}.csv").write_text(
            "".join(f"{format_csv_record(record)}\n" for record in records)
        )


def test_failed_run_preserves_previous_export_until_invalid_rows_are_quarantined(
    command, tmp_path, capsys
):
    def run(*options):
        exit_code = command(
            "run", "--data", tmp_path, "--to", tmp_path / "export", *options
        )
        return (
            exit_code,
            json.loads((tmp_path / "export" / METRICS_FILE).read_text())[
                "total_revenue"
            ],
        )

    tables = make_shop_tables()
    write_csv_files(tmp_path, tables)
    assert run() == (0, 410.02)
    assert (command("audit"), command("audit", "--min-order-rows", 5)) == (1, 0)

    tables["raw_order_items"] += [
        make_order_item("late", 2, "lamp", "-1", "0"),
        make_order_item("late", 3, "lamp", "100", "0"),
    ]
    write_csv_files(tmp_path, tables)
    assert (*run(), command("test")) == (1, 410.02, 1)
    assert (*run("--quarantine"), command("test")) == (0, 510.02, 0)

    capsys.readouterr()
    assert command("dashboard", "--top-n", 1) == 0
    stdout = capsys.readouterr().out
    assert "510.02" in stdout and "books" in stdout and "casa" not in stdout


def test_pipeline_steps_run_individually(command, warehouse, awkward, capsys):
    assert command("load", "--data", awkward, "--format", "parquet") == 0
    assert command("build", "--select", "dim_products") == 0
    assert command("build", "--select", "dim_date") == 1
    assert command("refresh") == 0
    assert command("update", "--data", awkward) == 0
    assert command("export") == 0
    assert command("storefront", "--data", awkward) == 0
    assert command("dictionary") == 0
    assert (
        command("sql", f"SELECT * FROM {warehouse.schema_prefix}staging.stg_orders")
        == 0
    )
    assert command("stream", "stream_order_quality_monitor", "--data", awkward) == 0
    capsys.readouterr()
    assert command("unused") == 0
    assert warehouse.path("marts.dim_products") in capsys.readouterr().out


def test_listed_query_accepts_parameters_and_writes_output(
    spark, shop, tmp_path, capsys
):
    assert cli.main(["jobs"]) == 0
    assert "source_freshness" in capsys.readouterr().out
    query_args = [
        "query",
        "source_freshness",
        "--data",
        shop,
        "--to",
        str(tmp_path / "ages"),
    ]
    assert cli.main([*query_args, "--set", "as_of", "yesterday"]) == 2
    assert (
        cli.main(
            [
                *query_args,
                "--set",
                "as_of",
                "2024-03-02 10:00",
                "--set",
                "warn_hours",
                "24",
            ]
        )
        == 0
    )
    orders_freshness = (
        spark.read.parquet(str(tmp_path / "ages"))
        .filter("source_name = 'raw_orders'")
        .first()
    )
    assert (orders_freshness.age_hours, orders_freshness.status) == (24, "warn")


def test_missing_input_prints_single_line_error(command, tmp_path, capsys):
    assert (command("export"), command("load", "--data", tmp_path)) == (2, 2)
    assert "Build it first.\norderloom: Nothing was loaded" in capsys.readouterr().err
