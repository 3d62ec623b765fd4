"""Stored daily summaries and the stream that closes days, on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import reports as R
from shelflife.plans import refresh as RF
from shelflife.plans import summaries as SM

from .compare import assert_same_rows, spark_rows
from .conftest import tables_dir
from .test_recurring_load import FIRST, RAW_ROWS, SECOND, _listing, _raw, _store


def test_summaries_follow_the_recurring_load(spark, scratch_dir):
    store, uri = _store(f"{scratch_dir}/store"), f"{scratch_dir}/summaries"
    RF.start_store(_raw(spark, *RAW_ROWS), store)
    SM.start_summaries(spark, store, uri)
    eggs = os.path.join(uri, "days", "date_collected=2024-04-03")

    def check(summaries):
        made_anew = SM.daily_summaries(spark.table(store.table).select(*S.PROCESSED_COLUMNS))
        assert_same_rows(spark_rows(summaries), spark_rows(made_anew))

    check(SM.refresh_summaries(spark, _listing(spark, FIRST), store, uri))
    files = sorted(os.listdir(eggs))
    both = _listing(spark, FIRST, SECOND)
    # A load whose summaries were never brought up to date is made up for.
    RF.refresh_warehouse(spark, both, store)
    check(SM.refresh_summaries(spark, both, store, uri))
    assert sorted(os.listdir(eggs)) == files
    check(SM.refresh_summaries(spark, both, store, uri))


def test_any_date_range_is_answered_without_items(spark):
    items = spark.read.parquet(f"{tables_dir('odd')}/published_items.parquet")
    summaries = SM.daily_summaries(items)
    for first, last in ((dt.date(2023, 5, 1), dt.date(2024, 2, 1)), (dt.date(1990, 1, 1), dt.date(1990, 2, 1))):
        chosen = items.where(F.col(S.DATE_COLLECTED).between(F.lit(first), F.lit(last)))
        part = SM.in_range(summaries, first, last)
        for report in ("top_wasted_products", "waste_by_food_type", "average_item_value", "expiry_timing"):
            want, got = getattr(R, report)(chosen), getattr(SM, report)(part)
            assert got.columns == want.columns
            assert_same_rows(spark_rows(got), spark_rows(want))
