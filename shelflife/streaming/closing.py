"""Daily totals over arriving files that close each day after a while.

A row counts for its day if its file arrived soon enough after it; later rows go to a
table of their own.  A day that no file can still change leaves the running state for
good, so the state holds about as many days as a file may be late.

Every micro-batch writes its late rows, the days it closed and the days still open to
folders of its own.  The open days come last and make the batch count: a batch that
stopped before is run again and writes the same folders anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.sources import landing as L
from shelflife.streaming import jobs as ST

CLOSE_AFTER_DAYS = 30
_STATE = T.StructType([
    T.StructField(S.DATE_COLLECTED, T.DateType()),
    T.StructField("items", T.LongType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("newest_file", T.DateType()),
])


def _add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy(S.DATE_COLLECTED).agg(
        F.sum("items").alias("items"), F.sum("total_value").alias("total_value"),
        F.max("newest_file").alias("newest_file"),
    )


def _closing_writer(result_uri: str, days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        late = F.coalesce(F.datediff("arrived", S.DATE_COLLECTED) > days, F.lit(False))

        def store(table: DataFrame, name: str) -> None:
            table.write.mode("overwrite").parquet(ST._version_uri(f"{result_uri}/{name}", batch_id))

        store(rows.where(late).select(*S.PROCESSED_COLUMNS, "arrived"), "late")
        fresh = rows.where(~late).groupBy(S.DATE_COLLECTED).agg(
            F.count(F.lit(1)).alias("items"), F.sum(S.DOLLAR_VALUE).alias("total_value"),
            F.max("arrived").alias("newest_file"),
        )
        before = ST.read_latest(spark, f"{result_uri}/open", _STATE, batch_id)
        totals = _add_up(fresh if before is None else fresh.unionByName(before)).persist()
        newest = totals.agg(F.max("newest_file")).first()[0]
        # Files come in order of their time, so no later one can add to these days.
        closed = F.coalesce(F.datediff(F.lit(newest), S.DATE_COLLECTED) > days, F.lit(False))
        store(totals.where(closed), "closed")
        store(totals.where(~closed), "open")
        totals.unpersist()
        rows.unpersist()

    return write


def close_days_stream(
    listing: DataFrame,
    result_uri: str,
    checkpoint_uri: str,
    days: int = CLOSE_AFTER_DAYS,
    available_now: bool = True,
    wait: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Lands and cleans arriving files and keeps daily totals of the rows that are not late.

    A row is late if its file's day lies more than ``days`` after the row's collection
    day; rows without a day never are.  Rows delivered again count again.
    """
    rows = C.clean_items(L.landed_records(listing)).select(
        *S.PROCESSED_COLUMNS, F.to_date("modification_time").alias("arrived")
    )
    writer = rows.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(
        _closing_writer(result_uri, days)
    )
    writer = ST._triggered(writer, available_now, processing_time)
    return ST._run(writer.start(), wait and available_now)


def _committed(spark: SparkSession, result_uri: str, name: str, schema: T.StructType) -> DataFrame:
    """What all complete batches wrote under ``name``."""
    last = ST._latest_version(spark, f"{result_uri}/open", None)
    if last is None:
        return spark.createDataFrame([], schema)
    numbered = T.StructType([*schema.fields, T.StructField(ST.VERSION, T.LongType())])
    return spark.read.schema(numbered).parquet(f"{result_uri}/{name}").where(
        F.col(ST.VERSION) <= last
    ).drop(ST.VERSION)


def late_rows(spark: SparkSession, result_uri: str) -> DataFrame:
    """The cleaned rows that came too late, with the day their file arrived."""
    schema = T.StructType([*S.PROCESSED_SCHEMA.fields, T.StructField("arrived", T.DateType())])
    return _committed(spark, result_uri, "late", schema)


def daily_totals(spark: SparkSession, result_uri: str) -> DataFrame:
    """``date_collected, items, total_value, late_items`` of every day that occurs."""
    parts = _committed(spark, result_uri, "closed", _STATE).union(
        ST.read_latest(spark, f"{result_uri}/open", _STATE)
    )
    late = late_rows(spark, result_uri).select(S.DATE_COLLECTED, F.lit(1).alias("late"))
    both = parts.select(S.DATE_COLLECTED, "items", "total_value", F.lit(0).alias("late")).union(
        late.select(S.DATE_COLLECTED, F.lit(0), F.lit(None).cast("double"), "late")
    )
    return both.groupBy(S.DATE_COLLECTED).agg(
        F.sum("items").alias("items"), F.sum("total_value").alias("total_value"),
        F.sum("late").alias("late_items"),
    )
