import os
import sys
import tempfile
from datetime import datetime, timedelta

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from trendlink.session import build_session

    scratch = tempfile.mkdtemp(prefix="trendlink-tests-")
    session = build_session(
        "trendlink-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.oracle import duck

    return duck(sf001)


@pytest.fixture
def stored(spark, tmp_path):
    """A folder with 200 made-up news messages of two 2-second batches."""
    from trendlink.sources.schemas import STREAM_RECORDS

    start = datetime(2024, 5, 6, 8)
    rows = [(None, bytearray(f"alpha beta{n % 3} gamma{n % 5}".encode()), "news", n % 2, n, start + timedelta(seconds=n % 4), 0) for n in range(200)]
    spark.createDataFrame(rows, STREAM_RECORDS).write.parquet(f"{tmp_path}/in/stream_records.parquet")
    return f"{tmp_path}/in"
