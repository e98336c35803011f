import os
import tempfile

import pytest

from cabspark.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


EVENT_LOG_DIR = tempfile.mkdtemp(prefix="cabspark-test-events-")


@pytest.fixture(scope="session")
def spark():
    events = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": EVENT_LOG_DIR}
    session = build_session("local[8]", shuffle_partitions=8, app_name="cabspark-tests", extra=events)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabspark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def event_log_dir() -> str:
    return EVENT_LOG_DIR


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="cabspark-test-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
