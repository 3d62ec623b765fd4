"""Stored daily summaries of the warehouse table, and the dashboard's answers from them.

A summary holds what the dashboard needs of one product on one day.  The recurring load
recomputes only the days it changed, and any date range is then answered by adding up
summaries, without reading an item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife import schema as S
from shelflife.functions.labels import TIMING_BUCKETS, percent
from shelflife.operators.ranking import top_k
from shelflife.plans import refresh as RF
from shelflife.sources.tables import empty_partitions, read_published

KEYS = (S.DATE_COLLECTED, S.FOOD_TYPE, S.FOOD_DETAIL)
SUMMARY_SCHEMA = T.StructType([
    T.StructField(S.DATE_COLLECTED, T.DateType()),
    T.StructField(S.FOOD_TYPE, T.StringType()),
    T.StructField(S.FOOD_DETAIL, T.StringType()),
    T.StructField("items", T.LongType()),
    T.StructField("valued_items", T.LongType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("items_before", T.LongType()),
    T.StructField("items_on", T.LongType()),
    T.StructField("items_after", T.LongType()),
])


def daily_summaries(items: DataFrame) -> DataFrame:
    """One row per day, kind of food and product; NULL is a value of its own in each."""
    days = F.col(S.DAYS_TO_EXPIRY)
    return items.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(S.DOLLAR_VALUE).alias("valued_items"),
        F.sum(S.DOLLAR_VALUE).alias("total_value"),
        F.count_if(days > 0).cast("long").alias("items_before"),
        F.count_if(days == 0).cast("long").alias("items_on"),
        F.count_if(days < 0).cast("long").alias("items_after"),
    )


def _write(summaries: DataFrame, uri: str, mode: str) -> None:
    # Only the days that have rows here are replaced.
    (
        summaries.hint("rebalance", S.DATE_COLLECTED).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic").partitionBy(S.DATE_COLLECTED).parquet(f"{uri}/days")
    )


def _note_run(spark: SparkSession, uri: str, run: int) -> None:
    spark.createDataFrame([(run,)], "run int").write.mode("append").parquet(f"{uri}/runs")


def read_summaries(spark: SparkSession, uri: str) -> DataFrame:
    """All stored summaries."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{uri}/days").select(*SUMMARY_SCHEMA.names)


def start_summaries(spark: SparkSession, store: RF.Store, uri: str) -> DataFrame:
    """Summarise the whole warehouse table of ``store`` into the new folder ``uri``."""
    _write(daily_summaries(read_published(spark, store.table)), uri, "errorifexists")
    _note_run(spark, uri, RF.last_run(spark, store))
    return read_summaries(spark, uri)


def refresh_summaries(
    spark: SparkSession, listing: DataFrame, store: RF.Store, uri: str
) -> DataFrame:
    """Bring the warehouse table up to date, then the summaries of the days that changed.

    The run that the summaries stand at is noted last, so a refresh that stopped
    half-way is made up for by the next one.
    """
    RF.refresh_warehouse(spark, listing, store)
    done = spark.read.schema("run int").parquet(f"{uri}/runs").agg(F.max("run")).first()[0]
    last = RF.last_run(spark, store)
    if last == done:
        return read_summaries(spark, uri)
    days = RF.changed_days(spark, store, range(done + 1, last + 1))
    items = read_published(spark, store.table)
    # Calendar days are few, so the list of changed ones is small.
    same_day = items[S.DATE_COLLECTED].eqNullSafe(days[S.DATE_COLLECTED])
    changed = items.join(F.broadcast(days), same_day, "left_semi")
    _write(daily_summaries(changed), uri, "overwrite")
    left = changed.select(S.DATE_COLLECTED).distinct()
    gone = days.join(left, days[S.DATE_COLLECTED].eqNullSafe(left[S.DATE_COLLECTED]), "left_anti")
    empty_partitions(spark, f"{uri}/days", SUMMARY_SCHEMA, [r[0] for r in gone.collect()])
    _note_run(spark, uri, last)
    return read_summaries(spark, uri)


def in_range(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The summaries of the days from ``first`` to ``last``, both included."""
    return summaries.where(F.col(S.DATE_COLLECTED).between(F.lit(first), F.lit(last)))


def top_wasted_products(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most discarded items, ties by name in code-point order."""
    counts = summaries.where(F.col(S.FOOD_DETAIL).isNotNull()).groupBy(S.FOOD_DETAIL).agg(
        F.sum("items").alias("items")
    )
    ranked = top_k(counts, [F.col("items").desc(), F.col(S.FOOD_DETAIL).asc()], k)
    return ranked.select("position", S.FOOD_DETAIL, "items")


def waste_by_food_type(summaries: DataFrame) -> DataFrame:
    """Items and percentage per food type."""
    counts = summaries.where(F.col(S.FOOD_TYPE).isNotNull()).groupBy(S.FOOD_TYPE).agg(
        F.sum("items").alias("items")
    )
    # One row per kind of food.
    total = F.sum("items").over(Window.partitionBy())
    return counts.select(S.FOOD_TYPE, "items", percent("items", total).alias("pct"))


def average_item_value(summaries: DataFrame) -> DataFrame:
    """Items with a dollar value and their mean value; NULL mean when none has one."""
    valued = F.coalesce(F.sum("valued_items"), F.lit(0))
    return summaries.agg(
        valued.alias("valued_items"), F.try_divide(F.sum("total_value"), valued).alias("avg_value")
    )


def expiry_timing(summaries: DataFrame) -> DataFrame:
    """Items thrown out before, on, after the label date or unknown, with shares: four rows."""
    known = [F.coalesce(F.sum(f"items_{b}"), F.lit(0)).alias(b) for b in TIMING_BUCKETS[:-1]]
    wide = summaries.agg(F.coalesce(F.sum("items"), F.lit(0)).alias("all_items"), *known).withColumn(
        TIMING_BUCKETS[-1], F.col("all_items") - sum(F.col(b) for b in TIMING_BUCKETS[:-1])
    )
    return wide.unpivot("all_items", list(TIMING_BUCKETS), "timing", "items").select(
        "timing", "items", percent("items", "all_items").alias("pct")
    )
