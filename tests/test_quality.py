"""Data-quality reports on hand-built rows."""

from __future__ import annotations

from shelflife import schema as S
from shelflife.operators import quality as Q


def _raw(spark, rows):
    full = [
        (i, dc, rt, "Store", "packaged", "rice", "best by", "english", "2024-01-02", 1.0, None, lat, lon, None)
        for i, dc, rt, lat, lon in rows
    ]
    return spark.createDataFrame(full, S.RAW_SCHEMA)


def test_repeats_and_reused_ids(spark):
    # Made-up rows: id 1 delivered twice unchanged, id 2 reused with NULLs in swapped places.
    rows = [
        (1, "2024-01-01", "drugstore", 40.7, -73.9),
        (1, "2024-01-01", "drugstore", 40.7, -73.9),
        (2, None, "x", 40.7, -73.9),
        (2, "x", None, 40.7, -73.9),
        (3, "2024-01-01", "drugstore", 40.7, -73.9),
        (None, "2024-01-01", "drugstore", 40.7, -73.9),
        (None, "2024-01-01", "drugstore", 40.7, -73.9),
    ]
    got = sorted(tuple(r) for r in Q.repeated_raw_rows(_raw(spark, rows)).collect())
    assert got == [(1, 2, 1, "exact_repeat"), (2, 2, 2, "reused_id")]


def test_coordinate_statuses(spark):
    rows = [
        (1, "2024-01-01", "d", 40.7, -73.9),
        (2, "2024-01-01", "d", -73.9, 40.7),
        (3, "2024-01-01", "d", 0.0, -73.9),
        (4, "2024-01-01", "d", None, -73.9),
    ]
    got = {r.status: r.items for r in Q.coordinate_quality(_raw(spark, rows)).collect()}
    assert got == {"ok": 1, "swapped": 1, "zero": 1, "missing": 1}
