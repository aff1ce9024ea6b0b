import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="keymend-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("keymend-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="keymend-run-")


@pytest.fixture()
def everything_hot(spark):
    """Treat every repeated key as hot, so every salted join takes its salted path."""
    spark.conf.set("keymend.skew.shares", "40000")  # more than the tables have rows
    yield
    spark.conf.unset("keymend.skew.shares")
