"""Build the twelve models from the raw schema, with or without data quality gates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.models import registry
from orderloom.models.staging import VIEWS
from orderloom.quality import quarantine
from orderloom.quality.data_tests import (
    DATA_TESTS,
    ERROR,
    WARN,
    DataTest,
    Findings,
    results_to_dataframe,
    run_tests,
)
from orderloom.session import Item, Result
from orderloom.sources import files
from orderloom.sources.inputs import create_local_df
from orderloom.sources.schemas import RAW_TABLES
from orderloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"
TEST_RESULTS_TABLE = "quality.test_results"


@dataclass(frozen=True)
class ModelResult:
    """The result of building and testing one model. ``rows`` and ``findings`` are None if it was skipped."""

    rows: DataFrame | None = None
    findings: Findings | None = None

    @property
    def status(self) -> str:
        if self.findings is None:
            return SKIPPED
        if self.findings.failed(ERROR):
            return FAILED
        return WARNED if self.findings.failed(WARN) else PASSED

    @property
    def blocks(self) -> bool:
        """Whether downstream models must be skipped."""
        return self.status in (FAILED, SKIPPED)


@dataclass(frozen=True)
class BuildResult:
    """The results of a build with data tests, keyed by model name."""

    models: dict[str, ModelResult]

    @property
    def passed(self) -> bool:
        return not any(model.blocks for model in self.models.values())

    @property
    def findings(self) -> list[Findings]:
        return [model.findings for model in self.models.values() if model.findings]

    @property
    def n_warnings(self) -> int:
        """The total number of failing rows across warn-level tests."""
        return sum(
            results.n_failing[test]
            for results in self.findings
            for test in results.failed(WARN)
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each model's status and, unless skipped, its row count and number of failed error-level tests."""
        rows = []
        for name, model in self.models.items():
            counts = (
                (model.findings.n_rows, len(model.findings.failed(ERROR)))
                if model.findings
                else (None, None)
            )
            rows.append((name, model.status, *counts))
        return create_local_df(
            spark,
            rows,
            "model_name string, status string, n_rows bigint, n_failed_tests bigint",
        )

    def test_report(self, spark: SparkSession, tests: Sequence[DataTest]) -> DataFrame:
        """Return each test's failing row count and status. Tests that read a skipped model are marked skipped."""
        counts = {
            test: count
            for results in self.findings
            for test, count in results.n_failing.items()
        }
        statuses = {test: test.status(count) for test, count in counts.items()}
        rows = [
            (
                test.name,
                test.model,
                test.severity,
                counts.get(test),
                statuses.get(test, SKIPPED),
            )
            for test in tests
        ]
        schema = "test_name string, model_name string, severity string, n_failing bigint, status string"
        return create_local_df(spark, rows, schema)


def build(
    warehouse: Warehouse,
    names: Sequence[str] = registry.MODEL_NAMES,
    tests: Sequence[DataTest] = DATA_TESTS,
    source_schema: str = "raw",
) -> BuildResult:
    """Build and test models and their dependencies, skipping models downstream of a failed error-level test.

    Independent branches continue, and skipped tables keep their existing data. Failures are reported in the result
    rather than raised, and every test that ran is stored in ``quality.test_results``. A test may read any model
    that is not downstream of the model under test.
    """
    if unknown := {name for test in tests for name in test.reads} - set(
        registry.MODEL_NAMES
    ):
        raise ValueError(f"A test reads {min(unknown)}, which is not a model.")

    def get_step_deps(step: tuple[Callable, str]) -> list[tuple[Callable, str]]:
        action, name = step
        if action is publish:
            return [(check, dep) for dep in registry.needs(name)]
        return [
            (publish, dep)
            for dep in {name}.union(
                *(test.reads for test in tests if test.model == name)
            )
        ]

    def publish(name: str, upstream: dict[str, ModelResult]) -> DataFrame | None:
        if any(model.blocks for model in upstream.values()):
            return None
        return _publish_model(
            warehouse, name, [model.rows for model in upstream.values()], source_schema
        )

    def check(name: str, inputs: dict[str, DataFrame | None]) -> ModelResult:
        built = {model: df for model, df in inputs.items() if df is not None}
        result = (
            ModelResult(built[name], run_tests(name, built, tests))
            if name in built
            else ModelResult()
        )
        logger.log(
            logging.WARNING if result.blocks else logging.INFO,
            "%s: %s",
            name,
            result.status,
        )
        return result

    def run_step(step: tuple[Callable, str], dep_results: dict) -> object:
        return step[0](
            step[1], {name: result for (_, name), result in dep_results.items()}
        )

    results = _run_in_dependency_order(
        warehouse.spark, [(check, name) for name in names], get_step_deps, run_step
    )
    outcome = BuildResult(
        {
            name: results[check, name]
            for name in registry.MODEL_NAMES
            if (check, name) in results
        }
    )
    warehouse.table(TEST_RESULTS_TABLE).replace(
        results_to_dataframe(warehouse.spark, outcome.findings)
    )
    return outcome


def build_quarantined(
    warehouse: Warehouse,
    names: Sequence[str] = registry.MODEL_NAMES,
    tests: Sequence[DataTest] = DATA_TESTS,
) -> BuildResult:
    """Quarantine rows that would block a build, then build and test the warehouse from the remaining rows."""
    quarantine.quarantine_raw_tables(warehouse)
    for name in RAW_TABLES.keys() - set(quarantine.VALIDATED_TABLES):
        warehouse.table(f"{quarantine.CLEAN_SCHEMA}.{name}").commit(
            warehouse.table(f"raw.{name}").current()
        )
    return build(warehouse, names, tests, quarantine.CLEAN_SCHEMA)


def refresh(
    warehouse: Warehouse,
    names: Sequence[str] = registry.MODEL_NAMES,
    resume: bool = False,
) -> None:
    """Rebuild models and their dependencies from the raw schema without running their tests.

    Each completed table records its run number and the state of its inputs. With ``resume``, tables whose
    inputs are unchanged are reused, so a restart only rebuilds missing or stale tables.
    A build from the quarantine's clean schema is reused only if all of its tables are up to date.
    """
    run_id = 1 + max(
        warehouse.table(model.table_name).notes().get("run", 0)
        for model in registry.TABLES.values()
    )
    is_complete = resume and finished_models(warehouse) == list(registry.TABLES)
    source_schema = source_schema_of(warehouse) if is_complete else "raw"

    def rebuild(name: str, upstream: dict[str, DataFrame]) -> DataFrame:
        if (
            resume
            and name in registry.TABLES
            and _is_finished(warehouse, name, source_schema)
        ):
            logger.info("%s: already finished", name)
            table = warehouse.table(registry.TABLES[name].table_name)
            table.publish()
            return table.read()
        return _publish_model(
            warehouse, name, list(upstream.values()), source_schema, run=run_id
        )

    _run_in_dependency_order(warehouse.spark, names, registry.needs, rebuild)


def finished_models(warehouse: Warehouse) -> list[str]:
    """Return the names of stored tables whose direct inputs have not changed since they were built."""
    source_schema = source_schema_of(warehouse)
    return [
        name for name in registry.TABLES if _is_finished(warehouse, name, source_schema)
    ]


def mark_finished(
    warehouse: Warehouse, names: Iterable[str], source_schema: str
) -> None:
    """Mark tables as up to date with their current inputs. ``names`` must be in dependency order."""
    for name in names:
        warehouse.table(registry.TABLES[name].table_name).annotate(
            **_provenance(warehouse, name, source_schema)
        )


def source_schema_of(warehouse: Warehouse) -> str:
    """Return the schema the fact table was built from: the raw schema, or the clean one after a quarantine."""
    return warehouse.table("marts.fct_order_items").notes().get("source_schema", "raw")


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a DataFrame for every model in a built warehouse, keyed by model name."""
    source_schema = source_schema_of(warehouse)
    views = {
        name: view.stored(warehouse, source_schema) for name, view in VIEWS.items()
    }
    return views | {
        name: warehouse.read(model.table_name)
        for name, model in registry.TABLES.items()
    }


def _publish_model(
    warehouse: Warehouse,
    name: str,
    upstream_dfs: list[DataFrame],
    source_schema: str,
    **metadata: object,
) -> DataFrame:
    """Publish one model from its published dependencies and return its DataFrame."""
    if name in VIEWS:
        VIEWS[name].publish(warehouse, source_schema)
        # Read from the folders: shuffle partitioning and joins depend on table size, which the catalog may not know.
        return VIEWS[name].stored(warehouse, source_schema)
    model = registry.TABLES[name]
    table = warehouse.table(model.table_name)
    metadata |= _provenance(warehouse, name, source_schema)
    return table.replace(
        model.derive(*upstream_dfs), model.partition_by, **metadata
    ).read()


def _provenance(warehouse: Warehouse, name: str, source_schema: str) -> dict:
    """Return lineage metadata that changes whenever one of the table's inputs changes."""

    def get_input_state(dep: str) -> list:
        if dep in registry.TABLES:
            return [warehouse.table(registry.TABLES[dep].table_name).version_number()]
        sources = [
            warehouse.table(f"raw.{source}").current() for source in VIEWS[dep].sources
        ]
        # Folders managed by the warehouse are immutable, but linked external ones can change.
        return [
            (
                folder
                if folder.startswith(f"{warehouse.root}/")
                else files.compute_fingerprint(warehouse.spark, folder)
            )
            for source in sources
            for folder in source.folders.values()
        ]

    return {
        "source_schema": source_schema,
        "inputs": {dep: get_input_state(dep) for dep in registry.needs(name)},
    }


def _is_finished(warehouse: Warehouse, name: str, source_schema: str) -> bool:
    metadata = warehouse.table(registry.TABLES[name].table_name).notes()
    return (
        bool(metadata)
        and _provenance(warehouse, name, source_schema).items() <= metadata.items()
    )


def _run_in_dependency_order(
    spark: SparkSession,
    targets: Iterable[Item],
    get_deps: Callable[[Item], Sequence[Item]],
    job: Callable[[Item, dict[Item, Result]], Result],
) -> dict[Item, Result]:
    """Run ``job`` for the targets and all upstream steps, starting each as soon as its dependencies finish."""
    graph, pending = {}, list(targets)
    while pending:
        if (step := pending.pop()) not in graph:
            graph[step] = get_deps(step)
            pending += graph[step]
    futures: dict[Item, Future] = {}

    def run_when_ready(step: Item) -> Result:
        return job(step, {dep: futures[dep].result() for dep in graph[step]})

    with ThreadPoolExecutor(max_workers=max(len(graph), 1)) as pool:
        for step in TopologicalSorter(graph).static_order():
            futures[step] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), step
            )
        return {step: future.result() for step, future in futures.items()}
