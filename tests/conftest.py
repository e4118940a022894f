"""Fixtures for the Spark session, the shared tables and small synthetic source tables."""

import os
from pathlib import Path

import duckdb
import pytest

from closebook import build_session
from tests import ledger_data, shared_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite generates thousands of classes, which would overflow the default JIT code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return the path to a copy of the shared tables with injected nulls and duplicate rows."""
    folder = tmp_path_factory.mktemp("tables")
    shared_tables.inject_nulls_and_duplicates(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", folder
    )
    return str(folder)


@pytest.fixture(scope="session")
def duck(tables):
    with duckdb.connect() as connection:
        shared_tables.register_views(connection, tables)
        yield connection


@pytest.fixture
def books(spark, tmp_path_factory):
    """Factory that writes small source tables and returns their folder. See ``ledger_data.write_books`` for defaults."""
    return lambda **rows: ledger_data.write_books(
        tmp_path_factory.mktemp("books"), **rows
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
