"""The warehouse table stored so that lookups by store, product or day read little of it.

Each of the three columns is cut into ranges that hold about equally many rows, and every
combination of ranges is stored in files of its own.  The smallest and largest values
that Parquet keeps per row group then rule out most files for any one value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import schema as S

LOOKUP_COLUMNS = (S.RETAILER_DETAIL, S.FOOD_DETAIL, S.DATE_COLLECTED)
ROWS_PER_CELL = 2_000_000
SAMPLE_ROWS = 50_000
_CELL = "storage_cell"


def _range_starts(df: DataFrame, columns: Sequence[str], rows: int, ranges: int) -> dict[str, list]:
    """Per column, the first value of each range but the lowest, from about ``SAMPLE_ROWS`` rows."""
    chance = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 30)) < math.ceil((1 << 30) * min(1, SAMPLE_ROWS / rows))
    sample = df.where(chance).select(*columns).toPandas()
    starts = {}
    for c in columns:
        values = sorted(sample[c].dropna())
        picked = {values[len(values) * k // ranges] for k in range(1, ranges)} if values else set()
        starts[c] = sorted(picked)
    return starts


def _range_number(column: str, starts: list) -> Column:
    if not starts:
        return F.lit(0)
    bounds = F.array(*[F.lit(s) for s in starts])
    return F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col(column))), F.lit(0))


def write_clustered(
    df: DataFrame, uri: str, columns: Sequence[str] = LOOKUP_COLUMNS, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Store all rows of ``df`` under the new folder ``uri``, clustered by ``columns``; returns the table.

    NULLs lie in a column's lowest range.  A table of up to ``rows_per_cell`` rows is one cell.
    """
    rows = df.count()
    ranges = math.ceil((rows / rows_per_cell) ** (1 / len(columns))) if rows else 1
    starts = _range_starts(df, columns, rows, ranges) if ranges > 1 else dict.fromkeys(columns, [])
    cell = F.concat_ws("-", *[_range_number(c, starts[c]).cast("string") for c in columns])
    (
        df.withColumn(_CELL, cell).hint("rebalance", _CELL).sortWithinPartitions(_CELL, *columns)
        .write.partitionBy(_CELL).parquet(uri)
    )
    return df.sparkSession.read.schema(df.schema).parquet(uri).select(*df.columns)


def read_clustered(spark: SparkSession, uri: str) -> DataFrame:
    """The stored rows, in the columns they came with."""
    return spark.read.parquet(uri).drop(_CELL)


def lookup_shares(spark: SparkSession, uri: str, columns: Sequence[str] = LOOKUP_COLUMNS) -> DataFrame:
    """``column_name, files, median_share``: what part of the files a lookup of one value reads.

    A file is read if the value lies between its smallest and largest; half of the column's
    values read at most the median share.
    """
    stored = spark.read.parquet(uri)
    result = []
    for c in columns:
        # One row per file, as the driver lists for every scan.
        ranges = stored.groupBy("_metadata.file_path").agg(F.min(c).alias("low"), F.max(c).alias("high")).collect()
        bounds = F.array(*[F.struct(F.lit(r["low"]).alias("low"), F.lit(r["high"]).alias("high"))
                           for r in ranges if r["low"] is not None])
        hit = F.size(F.filter(bounds, lambda b: (b["low"] <= F.col(c)) & (F.col(c) <= b["high"])))
        share = stored.select(c).dropna().distinct().select((hit / len(ranges)).alias("share"))
        result.append((c, len(ranges), share.agg(F.percentile_approx("share", 0.5)).first()[0]))
    return spark.createDataFrame(result, "column_name string, files int, median_share double")
