"""The recurring load: merge new deliveries and bring the warehouse table up to date.

A :class:`Store` keeps the raw table in one folder per run, a record of the files
merged so far and the warehouse table.  A refresh merges only files that the record
lacks and rewrites only the days that gained, lost or changed a row.  The record
is written last: a run that stops before it is simply repeated from the raw
table of the last complete run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.sources import landing as L
from shelflife.sources import tables as T

MERGED_FILES_DDL = "path string, modification_time timestamp_ntz, run int"


@dataclass(frozen=True)
class Store:
    """Root folder of the load's tables and the warehouse table's name."""

    root: str
    table: str

    @property
    def merged_files_uri(self) -> str:
        """The record of merged files, with the run that merged each."""
        return f"{self.root}/merged_files"

    def raw_uri(self, run: int) -> str:
        """The raw table as run number ``run`` left it."""
        return f"{self.root}/raw/run={run}"

    def staging_uri(self, run: int, name: str) -> str:
        """An intermediate table of one run."""
        return f"{self.root}/staging/run={run}/{name}"


def last_run(spark: SparkSession, store: Store) -> int:
    """Number of the last complete run, 0 for a new store."""
    merged = spark.read.schema(MERGED_FILES_DDL).parquet(store.merged_files_uri)
    return merged.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]


def changed_days(spark: SparkSession, store: Store, runs: range) -> DataFrame:
    """The days that ``runs`` rewrote in the warehouse table, as ``date_collected``."""
    found = spark.createDataFrame([], f"{S.DATE_COLLECTED} date")
    for run in runs:
        found = found.union(spark.read.schema(found.schema).parquet(store.staging_uri(run, "days")))
    return found.distinct()


def start_store(raw: DataFrame, store: Store) -> DataFrame:
    """Fills a new store from the raw table: run 0, with no files merged yet."""
    spark = raw.sparkSession
    T.write_raw(raw, store.raw_uri(0))
    cleaned = C.clean_items(T.read_raw(spark, store.raw_uri(0)))
    published = T.publish_partitioned(spark, cleaned, store.table, f"{store.root}/warehouse")
    spark.createDataFrame([], MERGED_FILES_DDL).write.parquet(store.merged_files_uri)
    return published


def _stored(df: DataFrame, uri: str) -> DataFrame:
    df.write.mode("overwrite").parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def refresh_warehouse(spark: SparkSession, listing: DataFrame, store: Store) -> DataFrame:
    """Merges the files of ``listing`` not merged before and returns the warehouse table.

    The table then equals the cleaned rows of the merged raw table.  Files of
    several runs must come in order of their time and path.
    """
    merged = spark.read.schema(MERGED_FILES_DDL).parquet(store.merged_files_uri)
    last = last_run(spark, store)
    run = last + 1
    new = listing.join(merged, ["path", "modification_time"], "left_anti")
    files = _stored(
        new.select("path", "modification_time", F.lit(run).alias("run")), store.staging_uri(run, "files")
    )
    if files.isEmpty():
        return T.read_published(spark, store.table)

    before = T.read_raw(spark, store.raw_uri(last))
    delivered = _stored(L.landed_records(new), store.staging_uri(run, "delivered"))
    T.write_raw(T.upsert_by_id(before, delivered), store.raw_uri(run))

    replaced = before.join(delivered.select(S.ID), S.ID, "left_semi")
    touched = C.clean_items(replaced.unionByName(T.arriving_rows(delivered)))
    days = _stored(touched.select(S.DATE_COLLECTED).distinct(), store.staging_uri(run, "days"))

    current = C.clean_items(T.read_raw(spark, store.raw_uri(run)))
    # Four-digit years bound the days to a few million dates.
    same_day = current[S.DATE_COLLECTED].eqNullSafe(days[S.DATE_COLLECTED])
    T.republish_days(spark, current.join(F.broadcast(days), same_day, "left_semi"), store.table)
    left = current.select(S.DATE_COLLECTED).distinct()
    gone = days.join(left, days[S.DATE_COLLECTED].eqNullSafe(left[S.DATE_COLLECTED]), "left_anti")
    T.empty_days(spark, [r[0] for r in gone.collect()], store.table)

    files.write.mode("append").parquet(store.merged_files_uri)
    return T.read_published(spark, store.table)
