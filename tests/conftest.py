import os
import tempfile

import pytest

from fleetspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetspark-tests-")
    session = build_session("local[8]", "fleetspark-tests", 8, {
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.fleetspark.workdir": f"{scratch}/work",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
