"""Positions and top-k lists that stay distributed when one group is huge.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row of
a group to one task.  The profiles rank every distinct value of a column, and a
free-text column can hold as many distinct values as the table has rows, so
:func:`with_positions` ranks by a range-partitioned sort instead: the sort
spreads even a single group over many tasks, each task numbers its rows
locally, and a small table of per-task counts turns local numbers into
positions within each group.

Top-k lists (:func:`top_k`, :func:`top_k_per_group`) keep the window form:
Spark plans a ``row_number() <= k`` filter as a partial group limit before the
shuffle, so at most k rows per group leave each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.session import checkpoint_root

_PART = "__part"
_SEQ = "__seq"
_FIRST = "__first"
_COUNT = "__count"
_OFFSET = "__offset"


def _range_partitions(df: DataFrame) -> int:
    """As many range partitions as the session shuffles into, and at least one per core."""
    spark = df.sparkSession
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        configured = 200
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = 1
    return max(configured, cores)


def sorted_and_numbered(
    df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rows range-partitioned and sorted by (group, order), tagged with task and sequence numbers.

    Range boundaries come from a sample of the sort keys, so a group holding
    most rows is cut across many partitions.  The result is checkpointed, so
    its partitions and numbers never change between uses.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    return (
        df.repartitionByRange(_range_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Adds the 1-based position of each row within its group, following ``order``.

    ``order`` must make rows unique within a group (add the group's key as a
    last tie-breaker) so positions do not depend on how rows were shuffled.
    The sorted, numbered rows are checkpointed under the session's checkpoint
    directory so both uses of them see the same partitions.
    """
    numbered = sorted_and_numbered(df, order, partition_by)
    groups = [f"__g{i}" for i in range(len(partition_by))]
    per_task = numbered.groupBy(_PART, *[F.col(c).alias(g) for c, g in zip(partition_by, groups)]).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_SEQ).alias(_FIRST)
    )
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_task.select(
        F.col(_PART).alias("__opart"),
        *groups,
        _FIRST,
        F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET),
    )
    cond = [F.col(_PART) == F.col("__opart")] + [
        F.col(c).eqNullSafe(F.col(g)) for c, g in zip(partition_by, groups)
    ]
    joined = numbered.join(offsets, cond, "inner")
    position = (F.col(_OFFSET) + (F.col(_SEQ) - F.col(_FIRST)) + 1).cast("int")
    return joined.select(*df.columns, position.alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with their position; a distributed top-k, no full sort."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their position in the group."""
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
