"""A warehouse table that is replaced in one step, with its earlier versions kept.

Every version is a table of its own, written once and never changed, and the table's
name is a view on one of them.  Publishing writes a new version first and then points
the view at it with a single change in the catalog.  A reader therefore sees the old
rows or the new ones, never a mix or a gap, and a query that has started goes on
reading the version it started with.  A publish that fails leaves the view alone.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelflife import schema as S
from shelflife.sources.tables import _day_layout

_NUMBER = re.compile(r"__v([0-9]+)\b")


def _version_table(table: str, version: int) -> str:
    return f"{table}__v{version}"


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all complete versions of ``table``, oldest first."""
    database, _, name = table.rpartition(".")
    found = spark.catalog.listTables(database or None, pattern=f"{name}__v*")
    return sorted(int(m[1]) for t in found if (m := re.fullmatch(re.escape(name) + r"__v([0-9]+)", t.name)))


def current_version(spark: SparkSession, table: str) -> int | None:
    """The version that readers of ``table`` get, None before the first publish."""
    if not spark.catalog.tableExists(table):
        return None
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    found = _NUMBER.search(about.get("View Text") or "")
    if found is None:
        raise ValueError(f"{table} is not a versioned table")
    return int(found[1])


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """All rows of one version, in the processed column order."""
    return spark.table(_version_table(table, version)).select(*S.PROCESSED_COLUMNS)


def switch_version(spark: SparkSession, table: str, version: int) -> None:
    """Make ``version`` the one that readers of ``table`` get, for example to undo a publish."""
    query = f"SELECT {', '.join(S.PROCESSED_COLUMNS)} FROM {_version_table(table, version)}"
    # Replacing a view drops and creates it; altering it is a single change.
    known = current_version(spark, table) is not None
    spark.sql(f"ALTER VIEW {table} AS {query}" if known else f"CREATE VIEW {table} AS {query}")


def publish_version(spark: SparkSession, source: DataFrame, table: str, root: str) -> int:
    """Replace all rows of ``table`` by those of ``source`` in one step; returns the new version.

    The version lies in a new folder under ``root``, partitioned by collection day.
    What a failed publish leaves there belongs to no version and is never read.  Of two
    publishes at the same time, the later one fails if both take the same number.
    """
    current_version(spark, table)
    version = max(versions(spark, table), default=0) + 1
    (
        _day_layout(source)
        .write.partitionBy(S.DATE_COLLECTED)
        .option("path", f"{root.rstrip('/')}/version={version}-{uuid.uuid4().hex[:8]}")
        .saveAsTable(_version_table(table, version))
    )
    switch_version(spark, table, version)
    return version
