"""Approximate profiles stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.operators import profiling as P
from shelflife.operators import sketches as K
from shelflife.sources import tables as T

from .conftest import tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_cardinality_within_five_percent(spark, scale):
    rows = C.filter_date_length_trimmed(T.read_table(spark, tables_dir(scale), "discarded_items"))
    exact = {r.column_name: r.cardinality for r in P.category_cardinality(rows).collect()}
    approx = {r.column_name: r.approx_cardinality for r in K.approx_category_cardinality(rows).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, c


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_products_per_store_within_five_percent(spark, scale):
    pub = T.read_table(spark, tables_dir(scale), "published_items")
    exact = {
        r.retailer_detail: r.n
        for r in pub.where(F.col(S.RETAILER_DETAIL).isNotNull() & F.col(S.FOOD_DETAIL).isNotNull())
        .groupBy(S.RETAILER_DETAIL)
        .agg(F.count_distinct(S.FOOD_DETAIL).alias("n"))
        .collect()
    }
    approx = {r.retailer_detail: r.approx_products for r in K.approx_distinct_products_per_store(pub).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in set(values) and below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


@pytest.mark.parametrize("scale", SCALES)
def test_value_quantiles_have_bounded_rank_error(spark, scale):
    pub = T.read_table(spark, tables_dir(scale), "published_items")
    values = [r[0] for r in pub.where(F.col(S.DOLLAR_VALUE).isNotNull()).select(S.DOLLAR_VALUE).collect()]
    for r in K.approx_value_quantiles(pub).collect():
        assert _rank_ok(values, r.quantile, r.value), r


@pytest.mark.parametrize("scale", SCALES)
def test_days_quantiles_per_food_type(spark, scale):
    pub = T.read_table(spark, tables_dir(scale), "published_items")
    dated = pub.where(F.col(S.FOOD_TYPE).isNotNull() & F.col(S.DAYS_TO_EXPIRY).isNotNull())
    groups: dict[str, list[int]] = {}
    for r in dated.select(S.FOOD_TYPE, S.DAYS_TO_EXPIRY).collect():
        groups.setdefault(r[0], []).append(r[1])
    got = K.approx_days_to_expiry_quantiles(pub).collect()
    assert len(got) == 2 * len(groups)
    for r in got:
        assert _rank_ok(groups[r.food_type], r.quantile, r.value), r


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_products_bounds(spark, scale):
    pub = T.read_table(spark, tables_dir(scale), "published_items")
    named = pub.where(F.col(S.FOOD_DETAIL).isNotNull())
    n = named.count()
    exact = {r[0]: r[1] for r in named.groupBy(S.FOOD_DETAIL).count().collect()}
    got = {r.food_detail: r.est_items for r in K.approx_top_products(pub).collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got, item
    for item, est in got.items():
        assert exact[item] >= 0.005 * n
        assert abs(est - exact[item]) <= 0.001 * n


def test_frequent_items_with_tiny_capacity_still_bounded(spark):
    # A hot value, a warm value and a long tail spread over several tasks.
    df = spark.range(0, 20000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.lit("warm"))
        .otherwise(F.col("id").cast("string"))
        .alias("v")
    )
    exact = {r.v: r[1] for r in df.groupBy("v").count().where("count >= 100").collect()}
    got = {r.v: r.est_items for r in K.frequent_items(df, "v", share=0.01, capacity=200).collect()}
    assert set(got) == set(exact) == {"hot", "warm"}
    for v, n in exact.items():
        assert n <= got[v] <= n + 20000 / 201


def test_frequent_items_of_no_values(spark):
    empty = spark.createDataFrame([(None,)], "v string")
    assert K.frequent_items(empty, "v").collect() == []
    assert K.frequent_items(empty.limit(0), "v").collect() == []


def test_quantiles_of_no_values_are_null(spark):
    empty = spark.createDataFrame([(None,)], f"{S.DOLLAR_VALUE} double")
    rows = K.approx_value_quantiles(empty).collect()
    assert [r.quantile for r in rows] == [0.01, 0.25, 0.5, 0.75, 0.99]
    assert all(r.value is None for r in rows)
