import os

import pytest

from shelfprice.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, extra={"spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
