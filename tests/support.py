"""Test helpers for writing input tables, simulating job crashes, running reference SQL, and comparing rows."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.sources.schemas import INPUT_TABLES
from orderloom.sources.tables import Table


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Sequence[Mapping]
) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are written as null."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLES[table_name])
    )
    pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Inject a crash after a table's files are written but before they are committed, and expect the job to fail."""
    original_commit = Table.commit

    def commit_or_crash(table: Table, *args: object, **kwargs: object) -> Table:
        if table.name == table_name:
            raise SimulatedCrash("stopped on purpose")
        return original_commit(table, *args, **kwargs)

    with patch.object(Table, "commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, query))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, collect_rows(expected))


def assert_same_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Floats use a small tolerance; other values must be equal."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(result), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(*values) for values in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: Sequence) -> list:
    normalized = (
        float(f"{float(value):.7g}") if isinstance(value, float | Decimal) else value
        for value in row
    )
    return [(value is not None, value) for value in normalized]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected
