"""Distributed positions agree with a plain window ranking, however skewed the groups."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelflife.operators.ranking import sorted_and_numbered, top_k, top_k_per_group, with_positions


def _skewed(spark):
    # One hot group holding most rows, many small ones, and a NULL group.
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), (F.col("id") % 37).alias("n"), F.col("id").cast("string").alias("v"))
    small = spark.range(0, 400).select((F.col("id") % 50).cast("string").alias("g"), (F.col("id") % 7).alias("n"), F.col("id").cast("string").alias("v"))
    nulls = spark.range(0, 20).select(F.lit(None).cast("string").alias("g"), F.col("id").alias("n"), F.col("id").cast("string").alias("v"))
    return hot.unionByName(small).unionByName(nulls)


def test_positions_match_row_number(spark):
    df = _skewed(spark)
    order = [F.col("n").desc(), F.col("v").asc()]
    got = {(r.g, r.v): r.position for r in with_positions(df, order, ["g"]).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.v): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want


def test_global_positions_and_top_k(spark):
    df = _skewed(spark)
    order = [F.col("n").desc(), F.col("g").asc_nulls_first(), F.col("v").asc()]
    ranked = sorted((r.position, r.v, r.g) for r in with_positions(df, order).collect())
    assert [p for p, _, _ in ranked] == list(range(1, df.count() + 1))
    head = [(r.position, r.v, r.g) for r in top_k(df, order, 5).orderBy("position").collect()]
    assert head == ranked[:5]


def test_top_k_per_group(spark):
    df = _skewed(spark)
    order = [F.col("n").desc(), F.col("v").asc()]
    got = {(r.g, r.position): r.v for r in top_k_per_group(df, ["g"], order, 3).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {
        (r.g, r.p): r.v
        for r in df.withColumn("p", F.row_number().over(w)).where("p <= 3").collect()
    }
    assert got == want


def test_a_hot_group_is_split_over_many_tasks(spark):
    df = _skewed(spark)  # the "hot" group holds 3000 of 3420 rows
    numbered = sorted_and_numbered(df, [F.col("n").desc(), F.col("v").asc()], ["g"])
    tasks = {r[0] for r in numbered.where(F.col("g") == "hot").select("__part").distinct().collect()}
    assert len(tasks) >= 4
