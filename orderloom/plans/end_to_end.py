"""End-to-end pipeline: load landed records into raw tables, build and test the models, and export metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from orderloom.ingest.landed import close_full_load, replace_raw_tables
from orderloom.plans.build import build, build_quarantined
from orderloom.quality.data_tests import DATA_TESTS, DataTest
from orderloom.reporting.metrics import (
    HEADLINE_SCHEMA,
    HEADLINE_METRICS,
    export_metrics,
)
from orderloom.session import run_concurrently
from orderloom.sources.inputs import create_local_df
from orderloom.sources.warehouse import Warehouse


def run_landed_to_metrics(
    warehouse: Warehouse, landed_df: DataFrame, export_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw tables with the landed records, then run ``build_and_export`` while writing the load audit."""
    parsed = replace_raw_tables(warehouse, landed_df)
    jobs = [
        partial(build_and_export, warehouse, export_dir),
        partial(close_full_load, warehouse, parsed),
    ]
    summary_df, _ = run_concurrently(warehouse.spark, call, jobs)
    return summary_df


def build_and_export(
    warehouse: Warehouse,
    export_dir: str | None = None,
    quarantine: bool = False,
    tests: Sequence[DataTest] = DATA_TESTS,
) -> DataFrame:
    """Build and test the models, and export the metrics if no error-level test fails.

    Returns one row with the build status, the number of rows with warnings, and the exported metrics. If the
    build fails, the metrics are null and the previous export is left unchanged.
    """
    result = (build_quarantined if quarantine else build)(warehouse, tests=tests)
    metrics = (
        export_metrics(warehouse, export_dir)
        if result.passed
        else dict.fromkeys(HEADLINE_METRICS)
    )
    row = (result.passed, result.n_warnings, *metrics.values())
    return create_local_df(
        warehouse.spark,
        [row],
        f"build_passed boolean, n_warn_rows bigint, {HEADLINE_SCHEMA}",
    )
