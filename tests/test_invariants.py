"""Properties every run must keep, whatever the session settings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelflife import entrypoints
from shelflife.operators import cleaning as C
from shelflife.operators import profiling as P
from shelflife.operators import reports as R
from shelflife.sources import tables as T

from .compare import assert_same_rows, spark_rows
from .conftest import tables_dir

JOBS = [
    "clean_items",
    "conform_schema",
    "category_shares",
    "share_labels",
    "expiry_timing_by_month",
    "store_waste_ranking",
    "waste_by_retailer_type",
    "date_rejection_reasons",
]


@pytest.fixture
def odd_dir():
    return tables_dir("odd")


def _with_conf(spark, key, value, fn):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return spark_rows(fn())
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("name", JOBS)
def test_results_do_not_depend_on_ansi_mode(spark, odd_dir, name):
    job = getattr(entrypoints, name)
    on = _with_conf(spark, "spark.sql.ansi.enabled", "true", lambda: job(spark, odd_dir))
    off = _with_conf(spark, "spark.sql.ansi.enabled", "false", lambda: job(spark, odd_dir))
    assert_same_rows(on, off)


@pytest.mark.parametrize("name", JOBS)
def test_results_do_not_depend_on_partition_count(spark, odd_dir, name):
    job = getattr(entrypoints, name)
    few = _with_conf(spark, "spark.sql.shuffle.partitions", "3", lambda: job(spark, odd_dir))
    many = _with_conf(spark, "spark.sql.shuffle.partitions", "17", lambda: job(spark, odd_dir))
    assert_same_rows(few, many)


def test_rows_in_equal_kept_plus_rejected(spark, odd_dir):
    raw = T.read_table(spark, odd_dir, "discarded_items")
    audit = C.rejection_audit(raw).first()
    assert audit.rows_in == raw.count()
    assert audit.rows_kept == C.clean_items(raw).count()
    assert audit.rows_rejected == C.rejected_rows(raw).count()


def test_shares_sum_to_one_hundred(spark, odd_dir):
    rows = C.filter_date_length_trimmed(T.read_table(spark, odd_dir, "discarded_items"))
    sums = P.category_shares(rows).groupBy("column_name").agg(F.sum("pct").alias("s")).collect()
    assert sums and all(math.isclose(r.s, 100.0, rel_tol=1e-9) for r in sums)
    pub = T.read_table(spark, odd_dir, "published_items")
    for frame in (R.waste_by_food_type(pub), R.expiry_timing(pub), R.store_waste_ranking(pub)):
        assert math.isclose(frame.agg(F.sum("pct")).first()[0], 100.0, rel_tol=1e-9)
    per_type = R.expiry_timing_by_food_type(pub).groupBy("food_type").agg(F.sum("pct").alias("s"))
    assert all(math.isclose(r.s, 100.0, rel_tol=1e-9) for r in per_type.collect())


def test_positions_are_dense_and_start_at_one(spark, odd_dir):
    rows = C.filter_date_length_trimmed(T.read_table(spark, odd_dir, "discarded_items"))
    by_column: dict[str, list[int]] = {}
    for r in P.category_counts(rows).select("column_name", "position").collect():
        by_column.setdefault(r.column_name, []).append(r.position)
    assert by_column and all(sorted(p) == list(range(1, len(p) + 1)) for p in by_column.values())


@pytest.mark.parametrize("name", ["clean_items", "delivery_lag_by_file", "expiry_timing_by_month", "late_rows_by_day"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    folder = tables_dir("sf0.001")
    job = getattr(entrypoints, name)
    utc = _with_conf(spark, "spark.sql.session.timeZone", "UTC", lambda: job(spark, folder))
    east = _with_conf(spark, "spark.sql.session.timeZone", "Asia/Tokyo", lambda: job(spark, folder))
    assert_same_rows(utc, east)


@pytest.mark.parametrize("name", ["parse_dates", "conform_schema", "malformed_date_values"])
def test_results_do_not_depend_on_the_date_parser_policy(spark, odd_dir, name):
    job = getattr(entrypoints, name)
    legacy = _with_conf(spark, "spark.sql.legacy.timeParserPolicy", "LEGACY", lambda: job(spark, odd_dir))
    corrected = _with_conf(spark, "spark.sql.legacy.timeParserPolicy", "CORRECTED", lambda: job(spark, odd_dir))
    assert_same_rows(legacy, corrected)
