import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
# Python workers import the package and the helpers of the tests too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, f"{REPO}/tests", os.environ.get("PYTHONPATH")]))

from gamepulse.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="gamepulse-tests",
        shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    from gamepulse.session import scratch_path

    return scratch_path(spark, "test")
