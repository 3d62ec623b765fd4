"""The dashboard's data model: a fact table of items with store, product and label dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife import schema as S

# Dimension name and the two columns that identify a member.
DIMENSIONS = {
    "store": (S.RETAILER_TYPE, S.RETAILER_DETAIL),
    "product": (S.FOOD_TYPE, S.FOOD_DETAIL),
    "label": (S.LABEL_TYPE, S.LABEL_LANGUAGE),
}
KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
_MOVED = {c for pair in DIMENSIONS.values() for c in pair}
FACT_SCHEMA = T.StructType(
    [T.StructField(k, T.LongType()) for k in KEYS]
    + [f for f in S.PROCESSED_SCHEMA.fields if f.name not in _MOVED]
)


def _same_member(left: DataFrame, right: DataFrame, columns: tuple[str, str]):
    first, second = (left[c].eqNullSafe(right[c]) for c in columns)
    return first & second


def build_dashboard_model(items: DataFrame, uri: str) -> None:
    """Writes ``store``, ``product``, ``label`` and the day-partitioned ``items`` under ``uri``.

    A dimension has one row per distinct pair of values, NULLs included, and a
    key that is unique within it.  Each is stored before the fact table looks its
    keys up, so a task that runs again cannot number them anew.
    """
    spark = items.sparkSession
    facts = items.select(*S.PROCESSED_COLUMNS)
    for name, columns in DIMENSIONS.items():
        members = items.select(*columns).distinct()
        members.select(F.monotonically_increasing_id().alias(f"{name}_key"), *columns).write.mode(
            "overwrite"
        ).parquet(f"{uri}/{name}")
        stored = spark.read.parquet(f"{uri}/{name}")
        facts = facts.join(stored, _same_member(facts, stored, columns)).drop(
            *[stored[c] for c in columns]
        )
    (
        facts.select(*FACT_SCHEMA.names)
        .hint("rebalance", S.DATE_COLLECTED)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(S.DATE_COLLECTED)
        .parquet(f"{uri}/items")
    )


def read_dashboard_model(spark: SparkSession, uri: str) -> DataFrame:
    """The items joined with their dimensions: the three keys and all processed columns."""
    out = spark.read.schema(FACT_SCHEMA).parquet(f"{uri}/items")
    for name in DIMENSIONS:
        out = out.join(spark.read.parquet(f"{uri}/{name}"), f"{name}_key")
    return out.select(*KEYS, *S.PROCESSED_COLUMNS)
