"""The command-line runner runs a job by name and writes or prints its result."""

from __future__ import annotations

import os

from shelflife.__main__ import job_names, main

from .conftest import tables_dir


def test_job_names_are_the_runnable_jobs():
    names = job_names()
    assert "top_wasted_products" in names and "run_end_to_end" in names
    assert "raw_items" not in names and "cleaned_items" not in names


def test_main_writes_a_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["top_wasted_products", tables_dir("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 10


def test_main_prints_a_result(spark, capsys):
    assert main(["expiry_timing", tables_dir("sf0.001"), "--show", "4"]) == 0
    printed = capsys.readouterr().out
    assert "timing" in printed and "unknown" in printed
