import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from fundlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "fundlake-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="fundlake-test-ckpt-"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return d


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
