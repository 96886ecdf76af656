from __future__ import annotations

import os
import uuid

import pytest

from tallyhouse.operators.groups import MAX_ROWS_PER_GROUP_KEY
from tallyhouse.session import create_session
from tallyhouse.storage.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.warehouse.dir": str(temp_dir),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "the warehouse"), prefix=f"test_{uuid.uuid4().hex}_"
    )


@pytest.fixture
def reopened(spark, warehouse):
    """Return a factory that reopens the test warehouse with no catalog entries, as a new application would."""
    return lambda: Warehouse(
        spark, warehouse.location, prefix=f"test_{uuid.uuid4().hex}_"
    )


@pytest.fixture
def configure(spark):
    """Provide a function that overrides the Spark session config for a single test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    """Force large-scale code paths on small inputs: disable broadcast joins and split groups into slices."""
    configure(
        {
            MAX_ROWS_PER_GROUP_KEY: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
