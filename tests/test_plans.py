"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import Observation

from shelflife import entrypoints
from shelflife.operators import cleaning as C
from shelflife.sources import tables as T

from .conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def test_top_k_is_taken_without_a_full_sort(spark):
    plan = _plan(entrypoints.top_wasted_products(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "limit=10" in plan


def test_top_k_per_group_limits_rows_before_the_shuffle(spark):
    plan = _plan(entrypoints.top_products_per_retailer_type(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_single_pass_jobs_scan_their_table_once(spark):
    folder = tables_dir("sf0.001")
    for name in ("rejection_audit", "date_rejection_reasons", "table_profile", "expiry_timing",
                 "category_cardinality", "approx_category_cardinality", "malformed_date_values"):
        assert _scans(_plan(getattr(entrypoints, name)(spark, folder))) == 1, name


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(entrypoints.average_item_value(spark, tables_dir("sf0.001")))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert read_schema.strip() == "ReadSchema: struct<approximate_dollar_value:double>"


def test_date_range_filter_reaches_the_scan(spark):
    plan = _plan(entrypoints.published_date_range_summary(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date_collected), GreaterThanOrEqual(date_collected,2024-01-01)" in plan


def test_aggregations_combine_before_the_shuffle(spark):
    folder = tables_dir("sf0.001")
    for name in ("waste_by_retailer_type", "daily_collected_counts", "mean_days_to_expiry_by_product"):
        plan = _plan(getattr(entrypoints, name)(spark, folder))
        assert "partial_" in plan, name


def test_cleaning_job_counts_rejections_on_its_single_scan(spark):
    raw = T.read_table(spark, tables_dir("sf0.001"), "discarded_items")
    observed = raw.observe(Observation("check"), *C.rejection_counters(raw))
    plan = _plan(C.clean_items(observed))
    assert "CollectMetrics" in plan and _scans(plan) == 1 and "Exchange" not in plan
