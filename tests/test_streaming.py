"""Streaming jobs resume after a stop: each input file counts once, and the end state equals batch."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelflife import entrypoints as E
from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.operators import reports as R
from shelflife.sources import tables as T
from shelflife.streaming import jobs as ST

from .compare import assert_same_rows, spark_rows
from .conftest import tables_dir

CHUNKS = 4


def _chunks(name: str, scale: str = "sf0.001"):
    table = pq.read_table(os.path.join(tables_dir(scale), f"{name}.parquet"))
    if name == "landing_files":
        table = table.sort_by("modification_time")
    step = -(-table.num_rows // CHUNKS)
    return [table.slice(i * step, step) for i in range(CHUNKS)]


def _deliver(chunks, folder, which):
    os.makedirs(folder, exist_ok=True)
    for i in which:
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def _raw_batch(spark):
    return T.read_table(spark, tables_dir("sf0.001"), "discarded_items")


def _run_in_phases(scratch_dir, name, start):
    """Delivers half the files, runs, delivers the rest, runs twice more on the same checkpoint."""
    chunks = _chunks(name)
    source = os.path.join(scratch_dir, "source")
    _deliver(chunks, source, range(CHUNKS // 2))
    start(source)
    _deliver(chunks, source, range(CHUNKS // 2, CHUNKS))
    start(source)
    start(source)


def test_clean_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "processed"), os.path.join(scratch_dir, "ckpt")

    def start(source):
        ST.clean_stream(ST.read_raw_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    _run_in_phases(scratch_dir, "discarded_items", start)
    got = spark.read.parquet(out).select(*S.PROCESSED_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(C.clean_items(_raw_batch(spark))))


def test_daily_counts_stream_equals_batch(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")

    def start(source):
        ST.daily_counts_stream(ST.read_raw_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    _run_in_phases(scratch_dir, "discarded_items", start)
    expected = (
        C.clean_items(_raw_batch(spark))
        .groupBy(S.DATE_COLLECTED, S.FOOD_TYPE)
        .agg(F.count(F.lit(1)).alias("items"), F.sum(S.DOLLAR_VALUE).alias("total_value"))
    )
    assert_same_rows(spark_rows(ST.read_latest(spark, out, ST.DAILY_SCHEMA)), spark_rows(expected))


def test_top_products_stream_equals_batch(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")

    def start(source):
        ST.top_products_stream(ST.read_raw_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    _run_in_phases(scratch_dir, "discarded_items", start)
    expected = R.top_wasted_products(C.clean_items(_raw_batch(spark)))
    got = ST.read_latest(spark, out, ST.TOP_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(expected.select("position", S.FOOD_DETAIL, "items")))


def test_rejection_audit_stream_equals_batch(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")

    def start(source):
        ST.rejection_audit_stream(ST.read_raw_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    _run_in_phases(scratch_dir, "discarded_items", start)
    got = ST.read_latest(spark, out, ST.AUDIT_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(C.rejection_audit(_raw_batch(spark))))


def test_top_products_survive_a_lost_result_write(spark, scratch_dir):
    """A batch whose result write was lost is replayed from the previous version."""
    out, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    chunks = _chunks("discarded_items")
    source = os.path.join(scratch_dir, "source")
    _deliver(chunks, source, range(CHUNKS))

    def start():
        ST.top_products_stream(ST.read_raw_stream(spark, source, max_files_per_trigger=1), out, ckpt)

    start()
    versions = sorted(d for d in os.listdir(out) if d.startswith("batch_id="))
    last = versions[-1]
    # Simulate a crash after the last batch wrote its result but before it committed:
    # drop its result version and its commit entry, then restart.
    shutil.rmtree(os.path.join(out, last))
    batch = last.split("=")[1]
    for name in (batch, f".{batch}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    start()
    expected = R.top_wasted_products(C.clean_items(_raw_batch(spark)))
    got = ST.read_latest(spark, out, ST.TOP_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(expected.select("position", S.FOOD_DETAIL, "items")))


def test_a_continuous_stream_picks_up_files_as_they_arrive(spark, scratch_dir):
    chunks = _chunks("discarded_items")
    source = os.path.join(scratch_dir, "source")
    _deliver(chunks, source, [0])
    out, ckpt = os.path.join(scratch_dir, "processed"), os.path.join(scratch_dir, "ckpt")
    query = ST.clean_stream(
        ST.read_raw_stream(spark, source), out, ckpt, available_now=False, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        _deliver(chunks, source, range(1, CHUNKS))
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(out).select(*S.PROCESSED_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(C.clean_items(_raw_batch(spark))))


@pytest.mark.parametrize("job", [E.stream_clean_items, E.stream_daily_counts, E.stream_top_products,
                                 E.stream_rejection_audit, E.stream_close_days, E.stream_land_restartable])
def test_streams_read_tables_of_several_files(spark, scratch_dir, job):
    rows = [{c: float(k) if c in (S.DOLLAR_VALUE, S.LAT, S.LONG) else f"{c} {k % 3}" for c in S.RAW_COLUMNS}
            | {S.ID: k, S.DATE_COLLECTED: f"2024-01-0{k}", S.LABEL_DATE: "2024-01-09"} for k in range(1, 9)]
    files = []
    for r in rows:
        text = (",".join(r) + "\n" + ",".join(map(str, r.values())) + "\n").encode()
        files.append({"path": f"/landing/{r[S.ID]}.csv", "modification_time": dt.datetime(2024, 1, 9),
                      "length": len(text), "content": text})
    whole, parts = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "parts")
    os.makedirs(whole)
    for name, made in (("discarded_items", rows), ("landing_files", files)):
        table = pa.Table.from_pylist(made)
        pq.write_table(table, os.path.join(whole, f"{name}.parquet"))
        _deliver([table.slice(k, 2) for k in range(0, 8, 2)], os.path.join(parts, f"{name}.parquet"), range(4))
    want = spark_rows(job(spark, whole))
    assert want
    assert_same_rows(spark_rows(job(spark, parts)), want)
