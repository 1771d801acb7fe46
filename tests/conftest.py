"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from routebook.operators.skew import GROUP_LIMIT_SETTING
from routebook.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Results must not depend on the session time zone, so tests use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Disable the C2 JIT compiler, whose overhead outweighs its benefit on tiny inputs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with a group size limit so low that small groups trigger skew handling."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "6")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a temporary directory of small edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
