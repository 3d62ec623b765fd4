"""The dashboard figures agree with the single-purpose reports; product families group as meant."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import reports as R
from shelflife.plans import dashboard as D
from shelflife.sources import tables as T

from .conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_figures_match_the_reports(spark, scale):
    pub = T.read_table(spark, tables_dir(scale), "published_items")
    dash = D.reproduce_dashboard(pub).collect()
    figure = {}
    for r in dash:
        figure.setdefault(r.figure, {})[r.label] = r

    top = {r.food_detail: (r.position, r.items) for r in R.top_wasted_products(pub).collect()}
    assert {k: (v.position, v.items) for k, v in figure[D.FIGURE_TOP_PRODUCTS].items()} == top

    shares = {r.food_type: (r.items, r.pct) for r in R.waste_by_food_type(pub).collect()}
    got = figure[D.FIGURE_FOOD_TYPES]
    assert set(got) == set(shares)
    assert all(got[k].items == v[0] and math.isclose(got[k].pct, v[1]) for k, v in shares.items())

    timing = {r.timing: r.items for r in R.expiry_timing(pub).collect() if r.items > 0}
    assert {k: v.items for k, v in figure[D.FIGURE_TIMING].items()} == timing

    avg = R.average_item_value(pub).first().avg_value
    assert math.isclose(figure[D.FIGURE_AVERAGE_VALUE]["all items"].value, avg)


def test_product_families_fold_plurals_and_keep_every_item(spark):
    # Made-up product names.
    names = [
        "Greek Yogurt", "Vanilla Yogurts", "Unsweetened 2% Milk", "Honey Blueberries",
        "Plain Blueberry", "Hummus", "Family Size Tomatoes", "Glasses", "Plain Veggie Wrap  ", None,
    ]
    df = spark.createDataFrame([(n, 1.0) for n in names], f"{S.FOOD_DETAIL} string, {S.DOLLAR_VALUE} double")
    fam = {r[0]: r[1] for r in df.select(S.FOOD_DETAIL, R.product_family().alias("f")).collect() if r[0]}
    assert fam["Greek Yogurt"] == fam["Vanilla Yogurts"] == "yogurt"
    assert fam["Honey Blueberries"] == fam["Plain Blueberry"] == "blueberry"
    assert fam["Unsweetened 2% Milk"] == "milk" and fam["Hummus"] == "hummus"
    assert fam["Family Size Tomatoes"] == "tomato" and fam["Glasses"] == "glass"
    assert fam["Plain Veggie Wrap  "] == "wrap"
    ranked = R.product_family_ranking(df).orderBy("position").collect()
    assert ranked[0].family in ("blueberry", "yogurt") and ranked[0].items == 2
    assert sum(r.items for r in ranked) == len([n for n in names if n])
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))


def test_family_ranking_covers_all_named_rows(spark):
    pub = T.read_table(spark, tables_dir("sf0.01"), "published_items")
    total = R.product_family_ranking(pub).agg(F.sum("items")).first()[0]
    assert total == pub.where(F.col(S.FOOD_DETAIL).isNotNull() & (F.trim(S.FOOD_DETAIL) != "")).count()


def test_dashboard_of_an_empty_table_still_has_its_headline(spark):
    empty = T.read_table(spark, tables_dir("sf0.001"), "published_items").limit(0)
    rows = D.reproduce_dashboard(empty).collect()
    assert [(r.figure, r.items, r.value) for r in rows] == [(D.FIGURE_AVERAGE_VALUE, 0, None)]
