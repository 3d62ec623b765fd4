"""The batch jobs: land deliveries, clean, publish, and their incremental variants.

Each job takes its inputs as DataFrames or URIs and writes where the caller
says.  Counts a job reports (rows rejected by the date check, archives that
cannot be opened) are gathered with ``DataFrame.observe`` during the job's one
write, so reporting never costs an extra scan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators import cleaning as C
from shelflife.sources import landing as L
from shelflife.sources import tables as T

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectionReport:
    """Rows entering the date check, kept by it and removed by it."""

    rows_in: int
    rows_kept: int

    @property
    def rows_rejected(self) -> int:
        """Rows the date check removed."""
        return self.rows_in - self.rows_kept


@dataclass(frozen=True)
class LandingReport:
    """Rows a landing run stored, archives it could not open and files it skipped."""

    rows_landed: int
    unreadable_archives: int = 0
    skipped_files: int = 0


def land_raw(listing: DataFrame, raw_uri: str, kinds: tuple[str, ...] = (L.KIND_ZIP, L.KIND_CSV)) -> LandingReport:
    """Decodes the listed files and stores their rows unchanged as the raw zone (overwrite).

    ``kinds`` picks archives, plain CSV files or both.  Members not ending in
    ``.csv`` and files of other kinds are skipped.  The report counts those files
    and the archives that cannot be opened; ``files_not_landed`` names them.
    """
    if any(k not in (L.KIND_ZIP, L.KIND_CSV) for k in kinds):
        raise ValueError(f"unknown file kinds: {kinds}")
    obs, files = Observation("landing"), Observation("landing_files")
    observed = listing.observe(
        files, F.count_if(~L.wanted_files(kinds)).cast("long").alias("skipped")
    )
    decoded = L.decoded_files(observed, kinds).observe(
        obs,
        F.count_if(L.is_record()).cast("long").alias("rows_landed"),
        F.count_if(~L.is_record()).cast("long").alias("unreadable"),
    )
    T.write_raw(decoded.where(L.is_record()), raw_uri)
    metrics = obs.get
    report = LandingReport(
        int(metrics["rows_landed"]), int(metrics["unreadable"]), int(files.get["skipped"])
    )
    if report.unreadable_archives or report.skipped_files:
        log.warning("%d archives cannot be opened, %d files of other kinds skipped",
                    report.unreadable_archives, report.skipped_files)
    return report


def clean_and_write(
    raw: DataFrame, processed_uri: str, mode: str = "errorifexists"
) -> RejectionReport:
    """The cleaning job: clean ``raw`` and write the processed folder, counting rejected rows.

    The counts are observed on the same scan that feeds the write, so the job
    reads the raw table once and never shuffles.
    """
    obs = Observation("date_check")
    observed = raw.observe(obs, *C.rejection_counters(raw))
    T.write_processed(C.clean_items(observed), processed_uri, mode)
    metrics = obs.get
    report = RejectionReport(int(metrics["rows_in"]), int(metrics["rows_kept"]))
    log.info(
        "date check: %d rows in, %d kept, %d rejected",
        report.rows_in,
        report.rows_kept,
        report.rows_rejected,
    )
    return report


def process_raw_items(
    spark: SparkSession, raw_uri: str, processed_uri: str, mode: str = "errorifexists"
) -> tuple[DataFrame, RejectionReport]:
    """Reads the raw zone, cleans it into the processed folder and returns its rows and counts."""
    report = clean_and_write(T.read_raw(spark, raw_uri), processed_uri, mode)
    return spark.read.parquet(processed_uri).select(*S.PROCESSED_COLUMNS), report


def quarantine_and_clean(
    raw: DataFrame, quarantine_uri: str, processed_uri: str, mode: str = "errorifexists"
) -> RejectionReport:
    """Writes the rows failing the date check, with their reason, to their own table,
    and the cleaned rows that pass it to the processed folder."""
    C.rejected_rows(raw).write.mode(mode).parquet(quarantine_uri)
    return clean_and_write(raw, processed_uri, mode)


def publish(spark: SparkSession, processed_uri: str, table: str, location: str) -> DataFrame:
    """Registers the processed files as an external table, then publishes the partitioned table."""
    external = T.register_external_table(spark, table, processed_uri)
    return T.publish_partitioned(spark, spark.table(external), table, location)


@dataclass(frozen=True)
class Layout:
    """Where an end-to-end run keeps each zone, and the warehouse table's name."""

    raw_uri: str
    processed_uri: str
    table: str
    table_uri: str

    @classmethod
    def under(cls, root: str, table: str) -> Layout:
        """The usual zone folders (raw, processed, warehouse/<table>) under one root."""
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/processed", table, f"{root}/warehouse/{table}")


def run_end_to_end(
    spark: SparkSession, listing: DataFrame, layout: Layout
) -> tuple[DataFrame, LandingReport, RejectionReport]:
    """Delivered files -> raw zone -> processed folder -> external table -> published table.

    Each stage overwrites its own output, so a rerun on the same files leaves
    the same published table.
    """
    landed = land_raw(listing, layout.raw_uri)
    rejected = clean_and_write(T.read_raw(spark, layout.raw_uri), layout.processed_uri, "overwrite")
    published = publish(spark, layout.processed_uri, layout.table, layout.table_uri)
    return published, landed, rejected


def upsert_raw(
    spark: SparkSession, target: DataFrame, listing: DataFrame, staging_uri: str, out_uri: str
) -> DataFrame:
    """Merges newly delivered rows into the raw table by id and writes the merged table.

    The delivered records are decoded once into ``staging_uri`` with their
    lineage (file time, path, member, record), then merged so the newest
    delivery of each id replaces every earlier row with that id.
    """
    L.landed_records(listing).write.mode("overwrite").parquet(staging_uri)
    delivered = spark.read.parquet(staging_uri)
    T.upsert_by_id(target, delivered).write.mode("overwrite").parquet(out_uri)
    return T.read_raw(spark, out_uri)
