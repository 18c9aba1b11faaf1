"""Fixtures shared by all tests."""

import os

import pytest

from fundloom.session import build_session
from tests.comparing import connect

# Tests run hundreds of tiny queries, so fast JIT compilation matters more than highly optimised code.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:FreqInlineSize=100 -XX:InlineSmallCode=500"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the path to a sample dataset of realistic raw tables."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(sample):
    return connect(sample)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
