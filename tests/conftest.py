"""Shared fixtures for the Spark session and test directories."""

import os
import time
from pathlib import Path

import pytest

from beaconlake.folders import Folder
from beaconlake.session import build_session
from beaconlake.workspace import Workspace
from tests.inputs import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def tables(tmp_path):
    """Create empty input tables for a test to populate."""
    return InputTables(tmp_path / "input")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "stored"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace.open(spark, str(tmp_path / "work space"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    previous_settings = []

    def set_conf(key, value):
        previous_settings.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fail_once(monkeypatch):
    """Inject a failure into one call of a function, either before or after it runs."""

    def inject_failure(target, name, call_no=1, after=False):
        original, calls = getattr(target, name), []

        def flaky_wrapper(*args, **kwargs):
            calls.append(name)
            if len(calls) != call_no:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise OSError("the machine was lost")

        monkeypatch.setattr(target, name, flaky_wrapper)

    return inject_failure
