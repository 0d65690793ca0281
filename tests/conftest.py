import os
import tempfile
from pathlib import Path

import pytest

from quotaflow.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="quotaflow-test-store-")
    session = build_session(
        app_name="quotaflow-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.quotaflow.store.dir": store},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-row data folder")
    return str(path)
