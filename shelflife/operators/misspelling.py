"""Misspelt names and the names they stand for.

A name is taken for a misspelling if a far more frequent name differs from it by one
slip of the keyboard: a character too many, missing or replaced, or two neighbours
swapped.  Names that differ by one slip are equal after deleting at most one character
from each, so only names that share such a shortened form are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.session import checkpoint_root

TIMES_AS_FREQUENT = 10


def plain_name(value: Column) -> Column:
    """Lower case, with single spaces for runs of white space and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(value), r"[ \t\r\n]+", " "))


def _shortened(name: Column) -> Column:
    """Hashes of the name itself and of the name without each of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    without = F.transform(places, lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    ))
    return F.array_distinct(F.array_append(without, F.xxhash64(name)))


def one_slip(a: Column, b: Column) -> Column:
    """Whether the texts differ by one character added, missing or replaced, or two swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)),
        F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)),
    ) == b)
    edits = F.levenshtein(a, b)
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & swapped)


def preferred_names(values: DataFrame, column: str, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """``name, items, preferred_name`` per distinct name in ``column``; NULL values do not count.

    A name's correction is the most frequent name at one slip's distance that has at
    least ``times`` its items, ties to the first in code-point order.  Corrections are
    followed to the end, which takes few steps as each is ``times`` as frequent as the last.
    """
    checkpoint_root(values.sparkSession)
    names = (
        values.where(F.col(column).isNotNull()).groupBy(plain_name(F.col(column)).alias("name"))
        .agg(F.count(F.lit(1)).alias("items")).checkpoint()
    )
    keyed = names.select("name", "items", F.explode(_shortened(F.col("name"))).alias("form"))
    better = keyed.where(F.col("items") >= times).select(
        F.col("name").alias("better"), F.col("items").alias("better_items"), "form"
    )
    corrections = (
        keyed.join(better, "form")
        .where((F.col("better_items") >= times * F.col("items"))
               & one_slip(F.col("name"), F.col("better")))
        .groupBy("name")
        .agg(F.min_by("better", F.struct(-F.col("better_items"), "better")).alias("preferred"))
        .checkpoint()
    )
    while True:
        further = corrections.select(F.col("name").alias("preferred"), F.col("preferred").alias("last"))
        joined = corrections.join(further, "preferred", "left").checkpoint()
        if joined.where("last IS NOT NULL").isEmpty():
            break
        corrections = joined.select("name", F.coalesce("last", "preferred").alias("preferred"))
    return names.join(corrections, "name", "left").select(
        "name", "items", F.coalesce("preferred", "name").alias("preferred_name")
    )
