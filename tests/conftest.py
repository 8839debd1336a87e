import os
import sys
import tempfile

import pytest

# Small matrices are slower on many threads; read when numpy is first imported.
os.environ.setdefault("OMP_NUM_THREADS", "1")
# The last day of the test tables.
os.environ["TALLYSTAR_LOAD_DAY"] = "2026-06-30"
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tallystar.session import build_session
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def mid_root(data_dir):
    return os.path.join(data_dir, "sf0.01")
