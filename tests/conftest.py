"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("discarded_items", "landing_files", "published_items")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be given in TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelflife-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelflife-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A new, empty scratch folder for one test."""
    return tempfile.mkdtemp(prefix="shelflife-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
