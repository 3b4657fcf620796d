import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from candleworks.session import configure

TABLE_NAMES = [
    "raw_klines",
    "kline_fact",
    "lake_candles",
    "topic_messages",
    "feed_frames",
    "lake_objects",
    "load_log",
    "symbol_dim",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="candleworks-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("candleworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
