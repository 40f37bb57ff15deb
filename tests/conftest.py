"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from lendcart.session import build_session
from tests import awkward_tables


def sample_dir(name):
    """Return the path of a sample dataset, failing the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to verify that days and months ignore the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of the smallest sample dataset."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path of a sample dataset large enough to measure model accuracy."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small edge-case dataset and return its path."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the medium sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
