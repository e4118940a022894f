"""Fixtures for the shared test corpus."""

import os
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_duck(corpus):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus}/{name}.parquet'"
            )
        yield connection
