"""Fixtures for the shared Spark session and the test datasets."""

from __future__ import annotations

import uuid

import pytest

from orderloom.session import get_session
from orderloom.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.shop import make_shop_tables
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **make_shop_tables())


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}_"
    )
