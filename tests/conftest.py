"""Fixtures shared by all tests."""

import os
import time
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tallyweir import Warehouse, build_session
from tallyweir.sources.files import FileSystem
from tests.rows import SMALL_TASK_SETTINGS

# PySpark returns timestamps in the local time zone, and the tests use naive UTC datetimes.
os.environ["TZ"] = "UTC"
time.tzset()

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def tiny_tasks(spark):
    for key, value in SMALL_TASK_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in SMALL_TASK_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that fails a table's commits beyond the first `after` attempts. The block must raise."""

    @contextmanager
    def inject_commit_failure(table_name, after=0):
        original_publish = FileSystem.publish_text
        attempts = count()

        def publish_or_fail(fs, path, text):
            if f"/{table_name}/commits/" in path and next(attempts) >= after:
                raise OSError("made-up outage")
            return original_publish(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up outage"
        ):
            patch.setattr(FileSystem, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
