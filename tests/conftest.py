"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lapsewise.plans.jobs import build_warehouse
from lapsewise.session import create_local_session
from lapsewise.sources.warehouse import Warehouse
from tests.samples import SIX_CUSTOMERS, generate_dirty_dataset
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(
        8,
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def typical() -> str:
    """Return the path to sample exports with about 2,000 customers."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to sample exports with about 20,000 customers."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("messy"), generate_dirty_dataset())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def six(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("six"), SIX_CUSTOMERS)


@pytest.fixture(scope="session")
def six_built(spark, six, tmp_path_factory) -> str:
    """Build a warehouse from the six-customer dataset. Tests must treat it as read-only."""
    target = str(tmp_path_factory.mktemp("six_built"))
    build_warehouse(spark, six, target)
    return target


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
