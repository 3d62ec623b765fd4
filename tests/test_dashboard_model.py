"""The dashboard's data model and the association of labels with timing."""

from __future__ import annotations

import math

import pytest

from shelflife import entrypoints as E
from shelflife import schema as S
from shelflife.operators.association import label_timing_association
from shelflife.operators.spelling import harmonize_spellings
from shelflife.plans.dashboard_model import DIMENSIONS
from shelflife.sources import tables as T

from .compare import assert_same_rows, spark_rows
from .conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_model_gives_the_items_back_with_one_key_per_member(spark, scale):
    model = E.build_dashboard_model(spark, tables_dir(scale)).cache()
    items = T.read_table(spark, tables_dir(scale), "published_items").select(*S.PROCESSED_COLUMNS)
    assert_same_rows(spark_rows(model.select(*S.PROCESSED_COLUMNS)), spark_rows(items))
    for name, columns in DIMENSIONS.items():
        members = model.select(f"{name}_key", *columns).distinct().collect()
        assert len({r[0] for r in members}) == len({tuple(r)[1:] for r in members}) == len(members)


def _items(spark, rows):
    schema = "label_type string, label_language string, food_type string, retailer_type string, no_days_untill_expire int"
    return spark.createDataFrame(rows, schema)


def test_association_is_one_when_the_label_settles_the_timing(spark):
    # Made-up items: label type decides, food type says nothing, one language, no store type.
    rows = [
        ("a", "english", "x", None, 3), ("a", "english", "y", None, 1),
        ("b", "english", "x", None, -1), ("b", "english", "y", None, -2),
        ("b", "english", "y", None, None),
    ]
    got = {r[0]: tuple(r)[1:] for r in label_timing_association(_items(spark, rows)).collect()}
    assert got["label_type"] == (4, 4.0, 1, 1.0)
    assert got["food_type"] == (4, 0.0, 1, 0.0)
    assert got["label_language"] == (4, 0.0, 0, None)
    assert got["retailer_type"] == (0, None, None, None)


def test_association_of_no_items(spark):
    got = label_timing_association(_items(spark, [])).collect()
    assert [tuple(r)[1:] for r in got] == [(0, None, None, None)] * 4


def test_association_counts_pairs_without_rows(spark):
    rows = [("a", None, None, None, 1)] * 2 + [("b", None, None, None, 0)] + [("b", None, None, None, 1)]
    got = label_timing_association(_items(spark, rows)).where("factor = 'label_type'").first()
    # Expected 1.5 and 0.5 in both rows; observed 2, 0, 1, 1.
    assert math.isclose(got.chi_square, 2 * (0.25 / 1.5 + 0.25 / 0.5))


def test_most_frequent_spelling_wins(spark):
    values = ["Ready-to-eat", "Ready To Eat ", "Ready To Eat ", "Té", "Te", "", None, "B-b", "B B"]
    df = spark.createDataFrame([(v,) for v in values], "food_type string")
    once = harmonize_spellings(df, ["food_type"])
    expected = [("Ready To Eat ",)] * 3 + [("Té",), ("Te",), ("",), (None,), ("B B",), ("B B",)]
    assert_same_rows(spark_rows(once), expected)
    assert_same_rows(spark_rows(harmonize_spellings(once, ["food_type"])), expected)
