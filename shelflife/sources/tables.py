"""Reading and writing the food-waste tables: raw zone, processed folder, warehouse table.

Storage is plain Parquet plus the session catalog, so every job runs on any
Spark deployment without extra table formats.  Writes that lay out the day
partitions use a REBALANCE on the day key: adaptive execution then gives most
days one file, splits a day that holds a large share of the rows over several
tasks instead of one, and merges tiny days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflife import schema as S

EXTERNAL_SUFFIX = "_external_table"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, uri: str) -> DataFrame:
    """Reads a raw zone folder with the raw schema."""
    return spark.read.schema(S.RAW_SCHEMA).parquet(uri)


def write_raw(rows: DataFrame, uri: str) -> None:
    """Stores raw rows unchanged as the raw zone, replacing any earlier copy."""
    rows.select(*S.RAW_COLUMNS).write.mode("overwrite").parquet(uri)


def write_processed(cleaned: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """Writes the cleaned rows as one unpartitioned Parquet folder.

    By default an existing folder is an error and is left unchanged; pass
    ``mode="overwrite"`` to replace it.
    """
    cleaned.select(*S.PROCESSED_COLUMNS).write.mode(mode).parquet(uri)


def _is_external(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(table).tableType.upper() == "EXTERNAL"


def register_external_table(spark: SparkSession, table: str, processed_uri: str) -> str:
    """Exposes the processed Parquet files as ``<table>_external_table`` without copying them.

    The schema is read from the files.  An earlier registration of the same
    name is replaced; a managed table of that name is never touched.
    """
    name = f"{table}{EXTERNAL_SUFFIX}"
    if spark.catalog.tableExists(name):
        if not _is_external(spark, name):
            raise ValueError(f"{name} exists and is not an external table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name, path=processed_uri, source="parquet", pathGlobFilter="*.parquet"
    )
    return name


def _day_layout(df: DataFrame) -> DataFrame:
    return df.select(*S.PROCESSED_COLUMNS).hint("rebalance", S.DATE_COLLECTED)


def publish_partitioned(spark: SparkSession, source: DataFrame, table: str, location: str) -> DataFrame:
    """Replaces the warehouse table with all rows of ``source``, one partition per collection day.

    Rows with a NULL day get a partition of their own.  A rerun on the same
    input gives the same table; nothing of the earlier version remains.
    Returns the table's rows in the processed column order.
    """
    if spark.catalog.tableExists(table) and not _is_external(spark, table):
        raise ValueError(f"{table} exists as a managed table; publish writes to an explicit location")
    (
        _day_layout(source)
        .write.mode("overwrite")
        # Replace every day, even where the session defaults to dynamic overwrite.
        .option("partitionOverwriteMode", "static")
        .partitionBy(S.DATE_COLLECTED)
        .option("path", location)
        .saveAsTable(table)
    )
    return read_published(spark, table)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The warehouse table in the processed column order (the day key is stored last)."""
    return spark.table(table).select(*S.PROCESSED_COLUMNS)


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name") == "Location"
    ).first()["data_type"]


def republish_days(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Replaces only the day partitions ``batch`` has rows for; other days stay as they were.

    A NULL day counts as one day.  The write uses dynamic partition overwrite
    on the table's location, then the catalog picks up any new day.
    """
    (
        _day_layout(batch)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(S.DATE_COLLECTED)
        .parquet(_location(spark, table))
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")
    return read_published(spark, table)


def empty_partitions(
    spark: SparkSession, location: str, schema: StructType, days: Sequence[dt.date | None]
) -> None:
    """Overwrites the day partitions under ``location`` with no rows; None is the NULL day's.

    An overwrite by day leaves days alone for which it has no rows, so days that
    lost their last row need this.
    """
    nothing = spark.createDataFrame(
        [], StructType([f for f in schema.fields if f.name != S.DATE_COLLECTED])
    )
    for day in days:
        value = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        nothing.write.mode("overwrite").parquet(f"{location}/{S.DATE_COLLECTED}={value}")


def empty_days(spark: SparkSession, days: Sequence[dt.date | None], table: str) -> None:
    """Removes all rows of ``days`` from the warehouse table; None is the NULL day."""
    if days:
        empty_partitions(spark, _location(spark, table), S.PROCESSED_SCHEMA, days)
        spark.sql(f"REFRESH TABLE {table}")


def latest_by_key(records: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """For each non-NULL ``key``, the one record that is greatest by ``order``.

    ``max_by`` is an ordinary aggregate, so Spark combines it inside each map
    task before the shuffle and a key delivered many times costs no more than
    a key delivered once.
    """
    payload = [c for c in records.columns if c not in (key, *order)]
    ranked = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
    )
    return ranked.select(key, "_latest.*")


DELIVERY_ORDER = ("modification_time", "path", "member_index", "record_index")


def arriving_rows(
    delivered: DataFrame, order: Sequence[str] = DELIVERY_ORDER, key: str = S.ID
) -> DataFrame:
    """The rows a merge adds: the newest delivery of each id and every row without one."""
    raw = list(S.RAW_COLUMNS)
    winners = latest_by_key(delivered.select(*raw, *order), key, order).select(*raw)
    return winners.unionByName(delivered.where(F.col(key).isNull()).select(*raw))


def upsert_by_id(
    target: DataFrame,
    delivered: DataFrame,
    order: Sequence[str] = DELIVERY_ORDER,
    key: str = S.ID,
) -> DataFrame:
    """Merges delivered rows into the raw table by id, the newest delivery winning.

    ``delivered`` carries the raw columns plus the lineage columns in
    ``order`` (latest file, then greatest path, then last member and record
    wins).  Every target row whose id was delivered is replaced by the one
    winning delivered row; target rows with other ids or a NULL id stay as
    they are, repeats included; delivered rows with a NULL id are all added.

    ``delivered`` should be materialised (the landing job stages it as
    Parquet), so that Spark knows its size and can choose how to join.
    """
    delivered_ids = delivered.where(F.col(key).isNotNull()).select(key).distinct()
    untouched = target.select(*S.RAW_COLUMNS).join(delivered_ids, key, "left_anti")
    return untouched.unionByName(arriving_rows(delivered, order, key))
