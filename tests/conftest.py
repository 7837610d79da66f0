"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from shopreach.session import start_session
from tests import shops


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Uses a time zone with daylight saving time to catch results that depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
    }
    session = start_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop():
    """Path to a sample dataset with six months of shop activity for a few hundred users."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_shop():
    """Like ``sample_shop``, but with thousands of users and enough purchases to evaluate a model."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("odd"), shops.make_edge_case_exports()
    )


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("tiny"), shops.make_tiny_exports())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})
