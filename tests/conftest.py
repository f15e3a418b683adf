import os
import tempfile

import pytest

from sluice.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the raw tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "sluice-tests", 8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def tiny_dir(spark):
    from tests.tiny import write_tiny
    return write_tiny(spark, tempfile.mkdtemp(prefix="sluice-tiny-"))
