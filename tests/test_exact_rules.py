"""Rules that are easy to get almost right: record ends, numbers, money totals, families."""

from __future__ import annotations

import io
import random

import pytest

from shelflife.operators import cleaning, reports


def test_equal_totals_rank_by_name(spark):
    rows = [(name, cents / 100) for name in "ab" for cents in (10, 20, 30)] * 7
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        table = spark.createDataFrame(rows, "food_detail string, approximate_dollar_value double")
        top = reports.top_wasted_products_by_value(table.repartition(3)).collect()
        assert [(r.food_detail, r.total_value) for r in top] == [("a", 4.2), ("b", 4.2)]


def test_every_product_has_a_family(spark):
    rows = [("Greek Yogurt -", 1.0), ("Yogurts", 1.0), ("Milk", 1.0), ("--", 1.0)]
    table = spark.createDataFrame(rows, "food_detail string, approximate_dollar_value double")
    got = {r.family: (r.items, r.pct) for r in reports.product_family_ranking(table).collect()}
    assert got == {"yogurt": (2, 50.0), "milk": (1, 25.0), "--": (1, 25.0)}


def test_strict_dates_fail_even_if_few_rows_are_read(spark):
    rows = [("2024-01-05", "2024-01-06"), ("2024-02-30", None)]
    table = spark.createDataFrame(rows, "date_collected string, label_date string")
    with pytest.raises(ValueError, match="date_collected holds .* '2024-02-30'"):
        cleaning.parse_dates_strict(table).limit(1)
