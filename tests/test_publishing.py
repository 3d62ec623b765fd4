"""Processed folder, external table, day-partitioned warehouse table and partial republish."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.operators import reports as R
from shelflife.plans import jobs as J
from shelflife.sources import tables as T

from .compare import assert_same_rows, spark_rows
from .conftest import tables_dir


def _name():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_processed_write_refuses_existing_folder_unless_overwrite(spark, scratch_dir):
    raw = T.read_table(spark, tables_dir("sf0.001"), "discarded_items")
    uri = os.path.join(scratch_dir, "processed")
    first = J.clean_and_write(raw, uri)
    assert first.rows_in == 2200 and first.rows_in == first.rows_kept + first.rows_rejected
    with pytest.raises(Exception):
        J.clean_and_write(raw, uri)
    assert spark.read.parquet(uri).count() == first.rows_kept
    J.clean_and_write(raw, uri, mode="overwrite")
    assert spark.read.parquet(uri).count() == first.rows_kept


def test_publish_is_partitioned_by_day_and_a_rerun_gives_the_same_table(spark, scratch_dir):
    processed = os.path.join(tables_dir("odd"), "published_items.parquet")
    table, location = _name(), os.path.join(scratch_dir, "warehouse")
    first = spark_rows(J.publish(spark, processed, table, location))
    expected = spark_rows(spark.read.parquet(processed).select(*S.PROCESSED_COLUMNS))
    assert_same_rows(first, expected)
    again = J.publish(spark, processed, table, location)
    assert_same_rows(spark_rows(again), expected)
    days = [d for d in os.listdir(location) if d.startswith("date_collected=")]
    assert "date_collected=__HIVE_DEFAULT_PARTITION__" in days
    assert spark.table(f"{table}_external_table").count() == len(expected)


def test_date_range_prunes_day_partitions(spark, scratch_dir):
    processed = os.path.join(tables_dir("sf0.001"), "published_items.parquet")
    table = _name()
    published = J.publish(spark, processed, table, os.path.join(scratch_dir, "wh"))
    plan = R.published_date_range_summary(published)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_collected" in plan


def test_republish_replaces_only_touched_days(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    current = T.read_table(spark, folder, "published_items")
    table = _name()
    T.publish_partitioned(spark, current, table, os.path.join(scratch_dir, "wh"))
    batch = C.clean_items(T.read_table(spark, folder, "discarded_items")).where(
        F.month(S.DATE_COLLECTED) == 3
    )
    result = T.republish_days(spark, batch, table)
    touched = {r[0] for r in batch.select(S.DATE_COLLECTED).distinct().collect()}
    untouched = current.where(~F.col(S.DATE_COLLECTED).isin(list(touched)) | F.col(S.DATE_COLLECTED).isNull())
    expected = spark_rows(batch) + spark_rows(untouched.select(*S.PROCESSED_COLUMNS))
    assert_same_rows(spark_rows(result), expected)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_upsert_keeps_the_newest_delivery_per_id(spark, broadcast_limit):
    raw_cols = list(S.RAW_COLUMNS)
    schema = S.RAW_SCHEMA

    def row(i, note):
        return (i, "2024-01-01", "r", "s", "f", "p", "l", "e", "2024-01-02", 1.0, "img", 1.0, 2.0, note)

    # Made-up rows: ids 1 and 2 are delivered again, id 3 is not, NULL ids stay apart.
    target = spark.createDataFrame(
        [row(1, "old"), row(1, "old"), row(2, "old"), row(3, "keep"), row(None, "nullid")], schema
    )
    lineage = "modification_time timestamp_ntz, path string, member_index int, record_index bigint"
    delivered = spark.createDataFrame(
        [
            row(1, "early") + (dt.datetime(2024, 1, 1), "a", 0, 0),
            row(1, "late") + (dt.datetime(2024, 2, 1), "a", 0, 0),
            row(2, "member0") + (dt.datetime(2024, 2, 1), "b", 0, 5),
            row(2, "member1") + (dt.datetime(2024, 2, 1), "b", 1, 0),
            row(None, "new-null") + (dt.datetime(2024, 2, 1), "b", 1, 1),
        ],
        schema.simpleString()[len("struct<"):-1].replace(":", " ") + ", " + lineage,
    )
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, broadcast_limit or -1)
    try:
        merged = T.upsert_by_id(target, delivered).select(*raw_cols).collect()
    finally:
        spark.conf.set(setting, before)
    got = sorted(((r.id, r.label_explanation) for r in merged), key=repr)
    assert got == sorted(
        [(1, "late"), (2, "member1"), (3, "keep"), (None, "nullid"), (None, "new-null")], key=repr
    )


def test_upsert_on_the_delivered_files_matches_a_plain_merge(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    listing = T.read_table(spark, folder, "landing_files")
    target = T.read_table(spark, folder, "discarded_items")
    source = []  # (order key, raw row)
    for f in listing.select("path", "modification_time", "content").toLocalIterator():
        blobs = []
        if f.path.endswith(".csv"):
            blobs = [(0, bytes(f.content))]
        elif f.path.endswith(".zip"):
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(f.content))) as z:
                    if z.testzip() is None:
                        blobs = [(i, z.read(m)) for i, m in enumerate(z.infolist()) if m.filename.endswith(".csv")]
            except zipfile.BadZipFile:
                blobs = []
        for member, blob in blobs:
            frame = pd.read_csv(io.BytesIO(blob), dtype=str, keep_default_na=False, na_values=[""])
            frame = frame.reindex(columns=list(S.RAW_COLUMNS))
            for c in S.NUMERIC_RAW_COLUMNS:
                frame[c] = pd.to_numeric(frame[c], errors="coerce")
            frame = frame.astype(object).where(frame.notna(), None)
            for k, r in enumerate(frame.itertuples(index=False)):
                row = tuple(int(v) if c == S.ID and v is not None else v for c, v in zip(S.RAW_COLUMNS, r))
                source.append(((f.modification_time, f.path, member, k), row))
    newest = {}
    for key, row in source:
        if row[0] is not None and (row[0] not in newest or key > newest[row[0]][0]):
            newest[row[0]] = (key, row)
    expected = [tuple(r) for r in target.collect() if r.id is None or r.id not in newest]
    expected += [row for _, row in newest.values()]
    expected += [row for _, row in source if row[0] is None]
    merged = J.upsert_raw(spark, target, listing, os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "r"))
    assert_same_rows(spark_rows(merged), expected)


def test_publish_replaces_every_day_even_under_dynamic_overwrite(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    current = T.read_table(spark, folder, "published_items")
    table, location = _name(), os.path.join(scratch_dir, "wh")
    T.publish_partitioned(spark, current, table, location)
    march = current.where(F.month(S.DATE_COLLECTED) == 3)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        result = T.publish_partitioned(spark, march, table, location)
        assert_same_rows(spark_rows(result), spark_rows(march.select(*S.PROCESSED_COLUMNS)))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
