import os
import tempfile

import pytest

from linenkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="linenkit-tests",
                            extra={"spark.driver.memory": "8g",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="linenkit-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="linenkit-test-")
