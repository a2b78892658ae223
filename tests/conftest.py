import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **made_up.awkward_tables())


@pytest.fixture(scope="session")
def separable_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("separable"), **made_up.make_separable_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def one_class_tables(tmp_path_factory):
    reviews = [
        (n, 1, made_up.BASE_TIMESTAMP, "great great film", "positive")
        for n in range(12)
    ]
    return write_tables(tmp_path_factory.mktemp("one_class"), reviews=reviews)


@pytest.fixture(scope="session")
def wordless_tables(tmp_path_factory):
    reviews = [
        (n, 1, made_up.BASE_TIMESTAMP, None, "positive" if n % 3 else "negative")
        for n in range(30)
    ]
    return write_tables(tmp_path_factory.mktemp("wordless"), reviews=reviews)
