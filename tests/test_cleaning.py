"""Cleaning semantics on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.functions.dates import has_ten_chars, parse_iso_date
from shelflife.functions.labels import share_label
from shelflife.operators import cleaning as C
from shelflife.operators import profiling as P
from shelflife.operators import reports as R

# Made-up item rows: [id, date_collected, label_date, food_type, food_detail, value].
EDGE_ROWS = [
    (1, "2024-01-10", "2024-01-10", "perishable", "greek yogurt", 2.0),
    (2, "2024-01-10", "2024-01-13", "perishable", "GREEK YOGURT", 3.0),
    (3, "2024-01-11", "2024-01-09", "ready-to-eat", "BBQ wrap", 7.0),
    (4, "2024-02-28", "2024-03-01", "shelf stable", "baker's mix", None),
    (5, "2024-01-11", "2024-02-30", "packaged", "2% milk", 4.0),
    (6, "2024-01-11", None, "packaged", "crackers", 1.0),
    (7, "2024-01", "2024-01-12", "packaged", "crackers", 1.0),
    (8, "2024-01-11", " 2024-01-12", "packaged", "crackers", 1.0),
    (9, "2024-01-11", "", "packaged", "crackers", 1.0),
    (10, "11/01/2024", "2024-01-12", "perishable", None, 4.0),
]


def raw_frame(spark, rows=EDGE_ROWS):
    full = [
        (i, dc, "drugstore", "Store", ft, fd, "best by", "english", ld, v, f"img_{i}", 40.7, -73.9, None)
        for i, dc, ld, ft, fd, v in rows
    ]
    return spark.createDataFrame(full, S.RAW_SCHEMA)


def by_id(rows):
    return {r["id"]: r for r in rows}


def test_clean_keeps_ten_character_dates_and_nulls_invalid_ones(spark):
    raw = raw_frame(spark)
    cleaned = C.clean_items(raw, drop=["image_id", "label_explanation"])
    got = by_id([r.asDict() for r in cleaned.collect()])
    assert sorted(got) == [1, 2, 3, 4, 5, 10]
    assert got[1]["food_detail"] == "Greek Yogurt" and got[1][S.DAYS_TO_EXPIRY] == 0
    assert got[2]["food_detail"] == "Greek Yogurt" and got[2][S.DAYS_TO_EXPIRY] == 3
    assert got[3]["food_type"] == "Ready-to-eat" and got[3]["food_detail"] == "Bbq Wrap"
    assert got[3][S.DAYS_TO_EXPIRY] == -2
    assert got[4]["food_type"] == "Shelf Stable" and got[4]["food_detail"] == "Baker's Mix"
    assert got[4][S.DAYS_TO_EXPIRY] == 2 and got[4][S.DOLLAR_VALUE] is None
    assert got[5]["label_date"] is None and got[5][S.DAYS_TO_EXPIRY] is None
    assert got[10]["date_collected"] is None and got[10]["food_detail"] is None
    assert got[1]["date_collected"] == dt.date(2024, 1, 10)


def test_cleaning_again_removes_exactly_the_rows_without_a_date(spark):
    cleaned = C.clean_items(raw_frame(spark))
    assert tuple(cleaned.columns) == S.PROCESSED_COLUMNS
    again = C.clean_items(cleaned)
    dated = cleaned.dropna(subset=list(S.DATE_COLUMNS))
    assert 0 < dated.count() < cleaned.count()
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, dated.collect()), key=repr)


def test_rejection_audit_counts_nulled_dates_as_kept(spark):
    row = C.rejection_audit(raw_frame(spark)).first()
    assert (row.rows_in, row.rows_kept, row.rows_rejected) == (10, 6, 4)


def test_trimmed_check_keeps_padded_dates_unchanged(spark):
    kept = C.filter_date_length_trimmed(raw_frame(spark)).collect()
    assert sorted(r.id for r in kept) == [1, 2, 3, 4, 5, 8, 10]
    assert [r.label_date for r in kept if r.id == 8] == [" 2024-01-12"]


def test_trimmed_check_strips_unicode_white_space(spark):
    # Made-up dates padded with a tab, a no-break space and an ideographic space.
    rows = [(1, "2024-01-10\t", " 2024-01-10", "x", "y", 1.0), (2, "2024-01-10", "2024-01-10　", "x", "y", 1.0)]
    kept = C.filter_date_length_trimmed(raw_frame(spark, rows)).collect()
    assert sorted(r.id for r in kept) == [1, 2]
    assert C.filter_date_length(raw_frame(spark, rows)).count() == 0


def test_strict_parse_fails_on_padded_or_impossible_dates(spark):
    trimmed = C.filter_date_length_trimmed(raw_frame(spark))
    with pytest.raises(Exception, match="not a valid yyyy-MM-dd date"):
        C.parse_dates_strict(trimmed).select(S.ID).collect()
    with pytest.raises(Exception, match="not a valid yyyy-MM-dd date"):
        C.parse_dates_strict(trimmed).count()


def test_strict_parse_passes_clean_dates(spark):
    good = raw_frame(spark).where(F.col("id").isin(1, 2, 3, 4))
    rows = C.parse_dates_strict(C.filter_date_length_trimmed(good)).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3, 4]


def test_date_typed_columns_pass_unchanged(spark):
    typed = C.parse_dates(raw_frame(spark))
    kept = C.filter_date_length(typed)
    assert kept.count() == typed.dropna(subset=["date_collected", "label_date"]).count()
    again = C.parse_dates(typed)
    assert again.schema == typed.schema


def test_title_case_rules(spark):
    df = spark.createDataFrame(
        [("ready-to-eat",), ("BBQ wrap",), ("baker's mix",), ("a  b ",), (None,), ("crème FRAÎCHE",)],
        "v string",
    )
    got = [r.v for r in C.title_case_columns(df, ["v"]).collect()]
    assert got == ["Ready-to-eat", "Bbq Wrap", "Baker's Mix", "A  B ", None, "Crème Fraîche"]


def test_share_labels_round_half_to_even(spark):
    df = spark.createDataFrame([(1, 12.5), (3, 37.5), (5, 62.5), (2, 2.5)], "n long, pct double")
    labels = [r.l for r in df.select(share_label("n", "pct").alias("l")).collect()]
    assert labels == ["1 (12%)", "3 (38%)", "5 (62%)", "2 (2%)"]


def test_profiles_on_tiny_column(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (None, "b"), (4, None)], "id long, c string")
    assert sorted((tuple(r) for r in P.distinct_values(df, "c").collect()), key=repr) == sorted(
        [("a",), ("b",), (None,)], key=repr
    )
    card = {r.column_name: r.cardinality for r in P.category_cardinality(df, ["c"]).collect()}
    assert card == {"c": 2}
    counts = {(r.value, r.id_count, r.position) for r in P.category_counts(df, ["c"]).collect()}
    assert counts == {("a", 2, 1), ("b", 0, 2)}
    shares = {r.value: (r.rows, round(r.pct, 6), r.position) for r in P.category_shares(df, ["c"]).collect()}
    assert shares == {"a": (2, round(200 / 3, 6), 1), "b": (1, round(100 / 3, 6), 2)}


def test_expiry_timing_has_four_buckets_even_when_empty(spark):
    df = spark.createDataFrame([(0,), (0,), (3,)], f"{S.DAYS_TO_EXPIRY} int")
    got = {r.timing: (r.items, r.pct) for r in R.expiry_timing(df).collect()}
    assert got["on"][0] == 2 and got["before"][0] == 1
    assert got["after"] == (0, 0.0) and got["unknown"] == (0, 0.0)


def test_reject_reasons_name_the_failing_columns(spark):
    got = {r.id: r.reject_reason for r in C.rejected_rows(raw_frame(spark)).collect()}
    assert got == {6: "label_date", 7: "date_collected", 8: "label_date", 9: "label_date"}


def test_cleaning_plan_is_one_stage_without_shuffle(spark):
    raw = raw_frame(spark)
    plan = C.clean_items(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_cleaning_scan_prunes_dropped_columns(spark, tmp_path):
    path = str(tmp_path / "raw")
    raw_frame(spark).write.parquet(path)
    plan = C.clean_items(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):]
    assert "image_id" not in read_schema and "label_explanation" not in read_schema


def _python_parse(text):
    """The date rule in plain Python: exactly dddd-dd-dd naming a real day, else None."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def test_date_parsing_agrees_with_a_plain_rule_on_generated_values(spark):
    rng = random.Random(7)
    values = []
    for _ in range(3000):
        y, m, d = rng.randint(1, 9999), rng.randint(0, 13), rng.randint(0, 32)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        # Made-up variants: padding, tabs, other separators, unpadded parts, truncation.
        variant = rng.choice(
            [base, " " + base, base + "\t", base.replace("-", "/"), f"{y}-{m}-{d}", base[:7], base[:9] + "x"]
        )
        values.append((variant,))
    values += [(None,), ("",), ("2024-02-29",), ("2023-02-29",), ("２０２４-01-01",)]
    df = spark.createDataFrame(values, "v string")
    got = df.select("v", parse_iso_date("v").alias("d"), has_ten_chars("v").alias("ten")).collect()
    for r in got:
        assert r.d == _python_parse(r.v), r.v
        assert r.ten == (r.v is not None and len(r.v) == 10), r.v


def test_title_case_agrees_with_a_plain_rule_on_generated_values(spark):
    rng = random.Random(11)
    # Made-up product words mixing case, accents, hyphens, apostrophes and digits.
    pieces = ["greek", "YOGURT", "crème", "FRAÎCHE", "ready-to-eat", "baker's", "2%", "jalapeño", "bbq", "", "ÉCLAIR"]
    values = [(" ".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))),) for _ in range(2000)]
    df = spark.createDataFrame(values + [(None,)], "v string")
    got = C.title_case_columns(df.withColumn("raw", F.col("v")), ["v"]).collect()
    for r in got:
        expected = None if r.raw is None else " ".join(w[:1].upper() + w[1:].lower() for w in r.raw.split(" "))
        assert r.v == expected, r.raw


def test_share_labels_round_like_python_formatting(spark):
    rng = random.Random(5)
    pairs = [(n, t) for t in (8, 16, 40, 200, 1000, 3) for n in range(0, t + 1)]
    pairs += [(rng.randint(0, 10**6), 10**6) for _ in range(500)]
    df = spark.createDataFrame(pairs, "n long, t long")
    rows = df.select("n", "t", share_label("n", F.col("n") / F.col("t") * 100).alias("label")).collect()
    for r in rows:
        assert r.label == f"{r.n} ({r.n / r.t * 100:.0f}%)", (r.n, r.t)
