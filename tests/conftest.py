import os

import pytest

from shoppulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("shoppulse-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "6g",
                                  "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
