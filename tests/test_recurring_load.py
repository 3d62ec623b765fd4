"""The recurring load, item history and raw-table checks, on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from shelflife import entrypoints as E
from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.operators.history import VALID_TO, item_history
from shelflife.operators.quality import infer_schema
from shelflife.plans import refresh as RF
from shelflife.sources import tables as T

from .compare import assert_same_rows, spark_rows
from .conftest import tables_dir

HEADER = "id,date_collected,food_detail,label_date,approximate_dollar_value\n"


def _file(name, day, *lines):
    content = (HEADER + "".join(f"{line}\n" for line in lines)).encode()
    return (f"file:/land/{name}", dt.datetime(2024, 5, day), len(content), content)


def _listing(spark, *files):
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"
    return spark.createDataFrame(list(files), schema)


def _raw(spark, *rows):
    """Made-up raw rows of (id, date_collected, food_detail); everything else is alike."""
    full = [
        (i, day, None, None, None, food, None, None, "2024-05-01", 1.0, None, None, None, None)
        for i, day, food in rows
    ]
    return spark.createDataFrame(full, S.RAW_SCHEMA)


def _store(scratch_dir):
    return RF.Store(scratch_dir, f"t_{uuid.uuid4().hex[:8]}")


RAW_ROWS = [
    (1, "2024-04-01", "rice"),
    (1, "2024-04-01", "rice"),
    (2, "2024-04-02", "milk"),
    (3, "2024-04-03", "eggs"),
    (4, "04/04/2024", "soup"),
    (None, "2024-04-05", "tofu"),
]
FIRST = _file("a.csv", 2, "1,2024-04-03,rice,2024-05-01,1.0", ",2024-04-05,tofu,2024-05-01,1.0")
SECOND = _file("b.csv", 3, "2,2024-4-2,milk,2024-05-01,1.0", "4,2024-04-04,soup,2024-05-01,1.0")


def test_refresh_equals_a_full_rebuild_on_the_tables(spark):
    folder = tables_dir("odd")
    rebuilt = C.clean_items(E.upsert_raw_by_id(spark, folder))
    assert_same_rows(spark_rows(E.refresh_warehouse(spark, folder)), spark_rows(rebuilt))


def test_open_versions_are_the_merged_raw_table(spark):
    for scale in ("sf0.001", "odd"):
        history = E.raw_item_history(spark, tables_dir(scale))
        still_open = history.where(F.col(VALID_TO).isNull()).select(*S.RAW_COLUMNS)
        merged = E.upsert_raw_by_id(spark, tables_dir(scale))
        assert_same_rows(spark_rows(still_open), spark_rows(merged))


def test_types_inferred_from_values(spark):
    columns = {
        "whole": ["1", " -20\t", "NA", ""],
        "too_big": ["9223372036854775808"],
        "day": ["2024-02-29", "null"],
        "no_day": ["2024-02-30"],
        "amount": ["1", "+.5", "2.", "1e-3"],
        "not_amount": ["1.5d"],
        "nothing": ["", "n/a"],
        "no_records": [None],
    }
    values = spark.createDataFrame(
        [(c, v) for c, vs in columns.items() for v in vs], "column_name string, value string"
    )
    got = {r[0]: tuple(r)[1:] for r in infer_schema(values).collect()}
    assert got == {
        "whole": ("bigint", 4, 2),
        "too_big": ("double", 1, 0),
        "day": ("date", 2, 1),
        "no_day": ("string", 1, 0),
        "amount": ("double", 4, 0),
        "not_amount": ("string", 1, 0),
        "nothing": ("void", 2, 2),
        "no_records": ("void", 0, 0),
    }
