"""Every job that has expected-result SQL returns the same rows and columns as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from shelflife import entrypoints
from shelflife.oracles import oracle_queries

from .compare import assert_same_rows, duck_types, spark_rows, spark_types
from .conftest import duck_for, tables_dir

ORACLES = oracle_queries()
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_expected_sql(spark, name, scale):
    folder = tables_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    job = getattr(entrypoints, name)
    result = job(spark, folder)
    con = duck_for(folder)
    rel = con.sql(ORACLES[name])
    assert spark_types(result) == duck_types(rel)
    assert_same_rows(spark_rows(result), rel.fetchall())
