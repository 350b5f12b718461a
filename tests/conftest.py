"""Shared fixtures: one local Spark session, the sample table folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.oracle import Oracle


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cinelake-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from cinelake.session import checkpoint_dir, get_session

    s = get_session(
        "local[4]",
        "cinelake-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(s, os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def oracle(root) -> Oracle:
    return Oracle(root)
