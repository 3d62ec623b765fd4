"""One spelling per category, for values that differ only in case, hyphens and spacing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.functions.dates import WHITESPACE_CHARS
from shelflife.session import checkpoint_root

_GAPS = "[" + re.escape(WHITESPACE_CHARS) + r"\-]+"


def spelling_key(c: str | Column) -> Column:
    """What all spellings of a category share: lower case, single spaces, no hyphens, no outer spaces."""
    text = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(text), _GAPS, " "))


def preferred_spellings(df: DataFrame, columns: Sequence[str] = S.TITLE_CASED_COLUMNS) -> DataFrame:
    """``column_name, category, preferred`` of each category that is spelt in several ways.

    The most frequent spelling is preferred; ties go to the first in code-point order.
    """
    counts = (
        df.select(*columns)
        .unpivot([], list(columns), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return (
        counts.groupBy("column_name", spelling_key("value").alias("category"))
        .agg(
            F.min_by("value", F.struct(-F.col("items"), F.col("value"))).alias("preferred"),
            F.count(F.lit(1)).alias("spellings"),
        )
        .where(F.col("spellings") > 1)
        .select("column_name", "category", "preferred")
    )


def harmonize_spellings(df: DataFrame, columns: Sequence[str] = S.TITLE_CASED_COLUMNS) -> DataFrame:
    """Replaces each value of ``columns`` by its category's preferred spelling; rows stay as they are.

    NULL stays NULL.  Only categories with several spellings are looked up, and
    Spark chooses the join by the size of that table.
    """
    checkpoint_root(df.sparkSession)
    preferred = preferred_spellings(df, columns).checkpoint(eager=True)
    out = df
    for c in columns:
        lookup = preferred.where(F.col("column_name") == c).select(
            F.col("category").alias("_category"), F.col("preferred").alias("_preferred")
        )
        out = (
            out.join(lookup, spelling_key(c) == F.col("_category"), "left")
            .withColumn(c, F.coalesce("_preferred", c))
            .drop("_category", "_preferred")
        )
    return out.select(*df.columns)
