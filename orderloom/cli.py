"""The command line.

A command prints its report. It exits with 1 if a blocking check found something, and with 2 if it was called
wrongly or an input is missing.
"""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.analytics import queries as analytics
from orderloom.incremental import queries as incremental
from orderloom.ingest import extracts, landed
from orderloom.ingest import queries as ingest
from orderloom.ml import queries as ml
from orderloom.models import queries as models
from orderloom.models.registry import MODEL_NAMES
from orderloom.plans import build as builds
from orderloom.plans import queries as plans
from orderloom.plans.dictionary import write_dictionary
from orderloom.plans.end_to_end import build_and_export
from orderloom.plans.inventory import refresh_record
from orderloom.plans.reopen import open_warehouse
from orderloom.plans.storefronts import add_storefront
from orderloom.plans.update import apply_order_changes
from orderloom.quality import audit as audits
from orderloom.quality import data_tests
from orderloom.quality import queries as quality
from orderloom.reporting import feeds, metrics
from orderloom.reporting import queries as reporting
from orderloom.session import get_session
from orderloom.sources import files
from orderloom.sources.catalog import NameTakenError
from orderloom.sources.inputs import read_input
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import queries as streaming

MAX_DISPLAY_ROWS = 200


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_jobs(
    plans, ingest, models, quality, reporting, incremental, analytics, ml
)
STREAMS = _discover_jobs(streaming)


def run(options: Namespace) -> int:
    """Load, build and test, then export the metrics if the build passed."""
    load(options)
    outcome = build_and_export(
        _get_warehouse(options),
        options.to,
        options.quarantine,
        _collect_data_tests(options),
    )
    outcome.show(vertical=True, truncate=False)
    return 0 if outcome.first().build_passed else 1


def load(options: Namespace) -> None:
    """Fill the raw schema and report its row counts."""
    warehouse = _get_warehouse(options)
    if options.format == "csv":
        extracts.load_extracts(warehouse, options.data, dict(options.extract))
    elif options.format == "parquet":
        extracts.record_row_counts(warehouse.link_raw_tables(options.data))
    else:
        load_records = (
            landed.load_new_files if options.only_new else landed.load_landed_records
        )
        load_records(
            warehouse, read_input(warehouse.spark, options.data, "landed_records")
        )
    _show(warehouse.read(extracts.ROW_COUNTS_TABLE))


def build(options: Namespace) -> int:
    """Build and test the models. A failed test skips what depends on it."""
    warehouse = _get_warehouse(options)
    job = builds.build_quarantined if options.quarantine else builds.build
    result = job(warehouse, options.select, _collect_data_tests(options))
    _show(result.summary(warehouse.spark))
    return 0 if result.passed else 1


def refresh(options: Namespace) -> None:
    """Rebuild the models without testing them."""
    warehouse = _get_warehouse(options)
    builds.refresh(warehouse, resume=options.resume)
    _show(refresh_record(warehouse))


def test(options: Namespace) -> int:
    """Run the declared data tests on the models as they are stored."""
    warehouse = _get_warehouse(options)
    results = data_tests.build_test_report(
        warehouse.spark,
        builds.read_stored_models(warehouse),
        _collect_data_tests(options),
    )
    _show(warehouse.replace(builds.TEST_RESULTS_TABLE, results))
    return 0 if results.filter(col("status") == data_tests.ERROR).isEmpty() else 1


def audit(options: Namespace) -> int:
    """Check the business invariants of the stored tables."""
    warehouse = _get_warehouse(options)
    checks = warehouse.replace(
        audits.AUDIT_TABLE, audits.audit(warehouse, options.min_order_rows)
    )
    _show(checks)
    return 0 if checks.filter("NOT passed").isEmpty() else 1


def export(options: Namespace) -> None:
    """Write the headline metrics and the chart series as JSON."""
    for name, value in metrics.export_metrics(
        _get_warehouse(options), options.to
    ).items():
        print(f"{name}: {value}")


def dashboard(options: Namespace) -> None:
    """Print the headline row and the tables by month, category and state."""
    warehouse = _get_warehouse(options)
    _show(metrics.dashboard_kpis(warehouse))
    _show(feeds.monthly_revenue(warehouse))
    _show(feeds.top_categories(warehouse, options.top_n))
    _show(feeds.delivery_by_state(warehouse))


def update(options: Namespace) -> None:
    """Carry the order change feed through the built warehouse."""
    warehouse = _get_warehouse(options)
    apply_order_changes(
        warehouse, read_input(warehouse.spark, options.data, "raw_order_changes")
    )
    _show(feeds.monthly_revenue(warehouse))


def storefront(options: Namespace) -> None:
    """Add a further storefront's landed records to the raw tables, and bring the models up to date."""
    warehouse = _get_warehouse(options)
    add_storefront(
        warehouse, read_input(warehouse.spark, options.data, "landed_records")
    )
    _show(refresh_record(warehouse))


def sql(options: Namespace) -> None:
    """Open the warehouse and run one SQL query on its tables and views."""
    _show(_open_warehouse(options).spark.sql(options.text))


def dictionary(options: Namespace) -> None:
    """Store and print the data dictionary."""
    _show(write_dictionary(_open_warehouse(options), _collect_data_tests(options)))


def stream(options: Namespace) -> None:
    """Run a stream from its checkpoint until it has caught up, or with --every until it is stopped."""
    warehouse = _get_warehouse(options)
    _show(
        STREAMS[options.name](warehouse.spark, options.data, warehouse, options.every)
    )


def query(options: Namespace) -> None:
    """Run one check, analysis or model on its own, and print its first rows or write all of them."""
    job = QUERIES[options.name]
    parameters = {
        name: _parse_parameter_value(job, name, text) for name, text in options.set
    }
    rows = job(get_session(), options.data, **parameters)
    if options.to:
        rows.write.parquet(options.to)
    else:
        _show(rows)


def jobs(_: Namespace) -> None:
    """List the queries and streams."""
    for name, job in (QUERIES | STREAMS).items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def unused(options: Namespace) -> None:
    """List the folders that no table refers to any more. Nothing is removed."""
    for folder in _get_warehouse(options).unused_folders():
        print(folder)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (FileNotFoundError, NameTakenError, ArgumentTypeError) as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 2


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderloom", description="An order-analytics warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    in_warehouse = (
        run,
        load,
        build,
        refresh,
        test,
        audit,
        export,
        dashboard,
        update,
        stream,
        unused,
    )
    in_warehouse += (storefront, sql, dictionary)
    parsers = {}
    for command in (*in_warehouse, query, jobs):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    def option(
        commands: Sequence[Callable], name: str, purpose: str, **settings: object
    ) -> None:
        for command in commands:
            parsers[command].add_argument(name, help=purpose, **settings)

    option(
        [query],
        "name",
        "as listed by the jobs command",
        choices=QUERIES,
        metavar="name",
    )
    option(
        [stream],
        "name",
        "as listed by the jobs command",
        choices=STREAMS,
        metavar="name",
    )
    option(in_warehouse, "--warehouse", "root folder of the warehouse", required=True)
    option(
        in_warehouse,
        "--schema-prefix",
        "keeps this warehouse's schemas apart in the catalog",
        default="",
    )
    option(
        [run, load, update, storefront, stream, query],
        "--data",
        "folder of the input",
        required=True,
    )
    option(
        [run, load],
        "--format",
        "what the input is",
        choices=("csv", "landed", "parquet"),
        default="csv",
    )
    option(
        [run, load],
        "--extract",
        "name and path of a CSV extract kept apart",
        nargs=2,
        action="append",
        default=[],
    )
    option(
        [run, load],
        "--only-new",
        "append the landed files that are not loaded yet",
        action="store_true",
    )
    option(
        [run, build],
        "--quarantine",
        "first set aside the rows that would block the build",
        action="store_true",
    )
    option(
        [build],
        "--select",
        "only these and what they need",
        nargs="+",
        choices=MODEL_NAMES,
        default=MODEL_NAMES,
    )
    option(
        [run, build, test, dictionary], "--tests", "TOML file with further data tests"
    )
    option([sql], "text", "a query such as 'SELECT * FROM marts.dim_date'")
    option(
        [refresh],
        "--resume",
        "keep finished tables whose inputs have not changed",
        action="store_true",
    )
    option(
        [audit],
        "--min-order-rows",
        "orders there must be more than",
        type=int,
        default=audits.MIN_ORDER_ROWS,
    )
    option([dashboard], "--top-n", "how many categories to show", type=int, default=10)
    option(
        [query],
        "--set",
        "name and value of a parameter of the query",
        nargs=2,
        action="append",
        default=[],
    )
    option(
        [stream],
        "--every",
        "keep running and look for new files this often, such as '5 minutes'",
    )
    option([run, export, query], "--to", "folder to write the result to")
    return parser


def _parse_parameter_value(job: Callable, name: str, text: str) -> object:
    """A value given on the command line, read as the type of the parameter's default."""
    try:
        default = inspect.signature(job).parameters[name].default
        if isinstance(default, date):
            return type(default).fromisoformat(text)
        return int(text) if isinstance(default, int) else text
    except (KeyError, ValueError) as error:
        raise ArgumentTypeError(
            f"{job.__name__} cannot take {text!r} as {name}."
        ) from error


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(get_session(), options.warehouse, options.schema_prefix)


def _open_warehouse(options: Namespace) -> Warehouse:
    return open_warehouse(get_session(), options.warehouse, options.schema_prefix)


def _collect_data_tests(options: Namespace) -> list[data_tests.DataTest]:
    own = (
        data_tests.parse_tests(files.read_text(get_session(), options.tests))
        if options.tests
        else []
    )
    return [*data_tests.DATA_TESTS, *own]


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
