"""Every version of an item across deliveries, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife import schema as S

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def item_history(baseline: DataFrame, delivered: DataFrame) -> DataFrame:
    """The raw columns of each version with ``valid_from`` and ``valid_to`` (NULL: open).

    ``baseline`` rows start before all deliveries and end when their id is first
    delivered.  ``delivered`` are landed records with lineage.  Of an id's records
    in files of one time the last counts, and it starts a version unless it
    repeats the one before.  Rows without an id are never replaced.  The
    versions still open are the rows an upsert of the same deliveries leaves.

    An id has at most one counted record per file time, which bounds the rows
    that the ordering by id brings together.
    """
    raw = list(S.RAW_COLUMNS)
    never = F.lit(None).cast("timestamp_ntz")
    arrived = F.col("modification_time").alias(VALID_FROM)
    keyed = F.col(S.ID).isNotNull()

    counted = (
        delivered.where(keyed)
        .groupBy(S.ID, arrived)
        .agg(
            F.max_by(
                F.struct(*[c for c in raw if c != S.ID]),
                F.struct("path", "member_index", "record_index"),
            ).alias("item")
        )
    )
    by_time = Window.partitionBy(S.ID).orderBy(VALID_FROM)
    versions = (
        counted.withColumn("before", F.lag("item").over(by_time))
        .where(~F.col("item").eqNullSafe(F.col("before")))
        .withColumn(VALID_TO, F.lead(VALID_FROM).over(by_time))
        .select(S.ID, "item.*", VALID_FROM, VALID_TO)
    )

    first_delivery = delivered.where(keyed).groupBy(S.ID).agg(
        F.min("modification_time").alias(VALID_TO)
    )
    # Rows without an id match nothing; kept out of the join, they cannot pile up in one task.
    replaced = baseline.where(keyed).select(*raw).join(first_delivery, S.ID, "left")
    parts = [
        replaced.withColumn(VALID_FROM, never),
        baseline.where(~keyed).select(*raw, never.alias(VALID_FROM), never.alias(VALID_TO)),
        delivered.where(~keyed).select(*raw, arrived, never.alias(VALID_TO)),
    ]
    for part in parts:
        versions = versions.unionByName(part)
    return versions.select(*raw, VALID_FROM, VALID_TO)
