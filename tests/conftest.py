import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_SCHEMA = (
    "customer_id string, product string, monday string, tuesday string, wednesday string, "
    "thursday string, friday string, saturday string"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("slotplan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configured = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="slotplan-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="slotplan-test-")


def raw_frame(spark, rows):
    """Raw eligibility lines (all text) from tuples of eight values."""
    return spark.createDataFrame(rows, RAW_SCHEMA)
