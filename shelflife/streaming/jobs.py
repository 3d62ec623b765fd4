"""Continuous versions of the landing and cleaning jobs, and running reports.

Every job is a Structured Streaming query with its own checkpoint location.
By default it runs once over everything available (``availableNow``) and
returns when done; with ``available_now=False`` it keeps running, every
``processing_time`` (e.g. ``"5 minutes"``) if given, and returns the running
query.  Either way it can be stopped at any point and restarted: the source
offsets and any aggregation state are recovered from the checkpoint and each
input file is processed exactly once.  Appends go to file sinks, whose commit log makes them
exactly-once.  Running reports write their whole result after every
micro-batch as a new version (``batch_id=N``); readers take the newest one
with :func:`read_latest`, a failed write never damages an older version, and a
replayed batch rewrites only its own.

Nothing is dropped for lateness: the running reports are keyed by bounded
dimensions (days and food types, products), so their state stays small
without a watermark and a row for an old day still lands in that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.operators.ranking import top_k
from shelflife.sources import landing as L

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _parquet_stream(
    spark: SparkSession,
    schema: T.StructType,
    folder: str,
    file_glob: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_raw_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw rows appended as Parquet files to a folder, read as a stream.

    ``file_glob`` restricts the stream to matching file names in the folder.
    """
    return _parquet_stream(spark, S.RAW_SCHEMA, folder, file_glob, max_files_per_trigger)


def read_listing_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stored landing listings (path, modification_time, length, content) read as a stream."""
    return _parquet_stream(spark, LISTING_SCHEMA, folder, file_glob, max_files_per_trigger)


def read_landing_folder_stream(
    spark: SparkSession, uri: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files arriving in a landing folder, oldest first, as a stream of binary-file rows."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.load(uri)
        .withColumnRenamed("modificationTime", "modification_time")
        .withColumn("modification_time", F.col("modification_time").cast("timestamp_ntz"))
    )


def _triggered(writer, available_now: bool, processing_time: str | None):
    """Run once over everything available, or continuously (every ``processing_time`` if given)."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def land_stream(
    listing: DataFrame,
    raw_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    wait: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Lands each arriving file once: its CSV rows are appended to the raw folder.

    Archives and plain CSV files are decoded as the batch landing job decodes
    them; other files and unreadable archives add no rows.
    """
    rows = L.landed_rows(listing)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_uri)
        .outputMode("append")
    )
    writer = _triggered(writer, available_now, processing_time)
    return _run(writer.start(raw_uri), wait and available_now)


def clean_stream(
    raw: DataFrame,
    processed_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    wait: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Cleans raw rows as they land and appends them to the processed folder, exactly once."""
    writer = (
        C.clean_items(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_uri)
        .outputMode("append")
    )
    writer = _triggered(writer, available_now, processing_time)
    return _run(writer.start(processed_uri), wait and available_now)


VERSION = "batch_id"


def _version_uri(result_uri: str, batch_id: int) -> str:
    return f"{result_uri.rstrip('/')}/{VERSION}={batch_id}"


def _latest_version(spark: SparkSession, result_uri: str, before: int | None) -> int | None:
    """The newest committed version under ``result_uri`` (older than ``before`` if given).

    Versions are folders batch_id=N; one counts as committed once it holds
    _SUCCESS.  Folders are checked newest first, so finding the latest costs one
    listing and usually one more lookup.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(result_uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    candidates = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{VERSION}="):
            version = int(name.split("=", 1)[1])
            if before is None or version < before:
                candidates.append((version, status.getPath()))
    for version, folder in sorted(candidates, key=lambda c: c[0], reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            return version
    return None


def read_latest(
    spark: SparkSession, result_uri: str, schema: T.StructType, before: int | None = None
) -> DataFrame | None:
    """The newest committed version of a running result (older than ``before`` if given).

    With no version yet, the result is empty when ``before`` is not given and
    None when it is (so a batch can tell "no earlier result" apart).
    """
    version = _latest_version(spark, result_uri, before)
    if version is None:
        return None if before is not None else spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_uri(result_uri, version))


def _snapshot_writer(result_uri: str):
    """Writes each micro-batch's whole result as its own version.

    A version is never rewritten by a later batch, so a failure mid-write
    leaves the previous version readable, and a replayed batch rewrites only
    its own version with the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_version_uri(result_uri, batch_id))

    return write


def daily_counts_stream(
    raw: DataFrame,
    result_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    wait: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running items and dollar totals per collection day and food type over cleaned rows.

    The result folder is rewritten from the aggregation state after every
    micro-batch; late rows for an old day are added to that day.
    """
    counts = (
        C.clean_items(raw)
        .groupBy(S.DATE_COLLECTED, S.FOOD_TYPE)
        .agg(F.count(F.lit(1)).alias("items"), F.sum(S.DOLLAR_VALUE).alias("total_value"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(_snapshot_writer(result_uri))
    )
    writer = _triggered(writer, available_now, processing_time)
    return _run(writer.start(), wait and available_now)


def rejection_audit_stream(
    raw: DataFrame,
    result_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    wait: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running rows in, kept and rejected by the date check, rewritten after every batch."""
    keep = C.date_length_ok(raw)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_in"), F.sum(F.when(keep, 1).otherwise(0)).cast("long").alias("rows_kept")
    ).select("rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_rejected"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(_snapshot_writer(result_uri))
    )
    writer = _triggered(writer, available_now, processing_time)
    return _run(writer.start(), wait and available_now)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField(S.DATE_COLLECTED, T.DateType()),
        T.StructField(S.FOOD_TYPE, T.StringType()),
        T.StructField("items", T.LongType()),
        T.StructField("total_value", T.DoubleType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)

TOP_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField(S.FOOD_DETAIL, T.StringType()),
        T.StructField("items", T.LongType()),
    ]
)


def _top_products_writer(result_uri: str, k: int):
    """Folds the products whose counts changed in a batch into the stored top-k list.

    Counts only grow, so a product outside the previous top k can enter it only
    if its count changed in this batch: the new list is the top k of the
    previous list and the changed products.  Replaying a batch gives the same
    list, because a changed product's new total supersedes its old entry.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        stored = read_latest(spark, result_uri, TOP_SCHEMA, before=batch_id)
        previous = stored.collect() if stored is not None else []
        prior = spark.createDataFrame(
            [(r[S.FOOD_DETAIL], r["items"]) for r in previous],
            f"{S.FOOD_DETAIL} string, items bigint",
        )
        candidates = (
            changed.select(S.FOOD_DETAIL, "items")
            .unionByName(prior)
            .groupBy(S.FOOD_DETAIL)
            .agg(F.max("items").alias("items"))
        )
        ranked = top_k(candidates, [F.col("items").desc(), F.col(S.FOOD_DETAIL).asc()], k)
        rows = ranked.select("position", S.FOOD_DETAIL, "items").collect()
        spark.createDataFrame(rows, TOP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            _version_uri(result_uri, batch_id)
        )

    return write


def top_products_stream(
    raw: DataFrame,
    result_uri: str,
    checkpoint_uri: str,
    k: int = 10,
    available_now: bool = True,
    wait: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps the ``k`` most wasted products (cleaned, title-cased) current as rows stream in."""
    counts = (
        C.clean_items(raw)
        .where(F.col(S.FOOD_DETAIL).isNotNull())
        .groupBy(S.FOOD_DETAIL)
        .agg(F.count(F.lit(1)).alias("items"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(_top_products_writer(result_uri, k))
    )
    writer = _triggered(writer, available_now, processing_time)
    return _run(writer.start(), wait and available_now)
