"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import duckdb
import pytest

from sparkcell.session import build_session

PROJECT_TABLES = ["umi_counts", "cell_barcodes", "gene_annotations", "cell_lists",
                  "cell_embeddings", "pca_submissions", "pca_submission_rows", "embeddings",
                  "documents", "orders", "lineitem"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "sparkcell-tests", shuffle_partitions=8, spark__driver__memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(autouse=True, scope="module")
def released(spark):
    """Frames that a module's jobs cached don't pile up over the whole run."""
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con
