"""Replacing the warehouse table in one step."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.session import unique_name
from shelflife.sources import versions as V


def items(spark, n: int, product: str):
    """Made-up items over a few days, some without a day, every tenth one repeated."""
    return spark.range(n).select(
        F.when(F.col("id") % 7 > 0, F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 7).cast("int")))
        .alias(S.DATE_COLLECTED),
        *[F.lit(product if f.name == S.FOOD_DETAIL else None).cast(f.dataType).alias(f.name)
          for f in S.PROCESSED_SCHEMA.fields[1:]],
    )


def test_readers_see_one_whole_version_at_any_time(spark, scratch_dir):
    table = unique_name("waste")
    assert V.current_version(spark, table) is None
    assert V.publish_version(spark, items(spark, 50, "Milk"), table, scratch_dir) == 1
    started = spark.table(table)
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            rows = spark.table(table).groupBy(S.FOOD_DETAIL).count().collect()
            seen.append({r[0]: r[1] for r in rows})

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for k in range(2, 5):
            assert V.publish_version(spark, items(spark, 10 * k, f"Bread {k}"), table, scratch_dir) == k
    finally:
        done.set()
        reader.join()
    whole = [{"Milk": 50}, *[{f"Bread {k}": 10 * k} for k in range(2, 5)]]
    assert seen and all(s in whole for s in seen)
    assert started.count() == 50
    assert V.versions(spark, table) == [1, 2, 3, 4]
    assert V.read_version(spark, table, 1).count() == 50
    assert spark.table(table).columns == list(S.PROCESSED_COLUMNS)
    assert spark.table(table).where("date_collected IS NULL").count() == 6
    V.switch_version(spark, table, 1)
    assert V.current_version(spark, table) == 1 and spark.table(table).count() == 50


def test_a_failed_publish_changes_nothing(spark, scratch_dir):
    table = unique_name("waste")
    V.publish_version(spark, items(spark, 20, "Milk"), table, scratch_dir)
    broken = items(spark, 20, "Bread").withColumn(
        S.LABEL_TYPE, F.when(F.rand() >= 0, F.raise_error(F.lit("stopped half-way"))).cast("string")
    )
    with pytest.raises(Exception, match="stopped half-way"):
        V.publish_version(spark, broken, table, scratch_dir)
    assert V.current_version(spark, table) == 1 and V.versions(spark, table) == [1]
    assert V.publish_version(spark, items(spark, 5, "Bread"), table, scratch_dir) == 2
    assert spark.table(table).count() == 5


def test_other_tables_are_not_taken_for_versions(spark, scratch_dir):
    table = unique_name("plain")
    spark.range(3).write.option("path", f"{scratch_dir}/plain").saveAsTable(table)
    with pytest.raises(ValueError, match="not a versioned table"):
        V.publish_version(spark, items(spark, 5, "Bread"), table, f"{scratch_dir}/v")
