import os

import pytest

from tillwise.session import build_session


def data_root(sf: str = "sf0.001") -> str:
    """Folder of the raw tables at scale ``sf``; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[8]",
        app="tillwise-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
