"""How strongly labels, food and stores relate to when an item is thrown out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.functions.labels import AFTER, BEFORE, ON, timing_bucket
from shelflife.session import checkpoint_root

FACTORS = (S.LABEL_TYPE, S.LABEL_LANGUAGE, S.FOOD_TYPE, S.RETAILER_TYPE)
_TIMINGS = (BEFORE, ON, AFTER)


def label_timing_association(df: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Chi-square statistic and Cramer's V of each factor against the timing before, on or after the label date.

    Items without days to expiry are left out, and for each factor those
    without a value.  V is 0 when the factor says nothing about the timing and 1
    when it settles it; it is NULL when only one value or one timing occurs.  A
    factor without items has 0 items and NULL elsewhere.
    """
    checkpoint_root(df.sparkSession)
    dated = df.where(F.col(S.DAYS_TO_EXPIRY).isNotNull())
    timing = F.col("timing")
    # One row per factor and value with its items per timing; both steps below read it.
    table = (
        dated.select(timing_bucket(S.DAYS_TO_EXPIRY).alias("timing"), *factors)
        .unpivot("timing", list(factors), "factor", "value")
        .where(F.col("value").isNotNull())
        .groupBy("factor", "value")
        .agg(F.count(F.lit(1)).alias("row_items"), *[F.count_if(timing == t).alias(t) for t in _TIMINGS])
        .checkpoint(eager=True)
    )
    totals = table.groupBy("factor").agg(
        F.sum("row_items").alias("items"),
        F.count(F.lit(1)).alias("n_values"),
        *[F.sum(t).alias(f"all_{t}") for t in _TIMINGS],
    )
    terms = F.lit(0.0)
    for t in _TIMINGS:
        expected = F.col("row_items").cast("double") * F.col(f"all_{t}") / F.col("items")
        terms = terms + F.when(
            F.col(f"all_{t}") > 0, (F.col(t) - expected) * (F.col(t) - expected) / expected
        ).otherwise(F.lit(0.0))
    timings = sum((F.col(f"all_{t}") > 0).cast("int") for t in _TIMINGS)
    measured = (
        table.join(F.broadcast(totals), "factor")  # one row per factor
        .groupBy("factor", "items", "n_values", timings.alias("n_timings"))
        .agg(F.sum(terms).alias("chi_square"))
    )
    freedom = (F.col("n_values") - 1) * (F.col("n_timings") - 1)
    smaller = F.least(F.col("n_values") - 1, F.col("n_timings") - 1)
    names = df.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return names.join(measured, "factor", "left").select(
        "factor",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        "chi_square",
        freedom.cast("int").alias("degrees_of_freedom"),
        F.when(freedom > 0, F.sqrt(F.col("chi_square") / (F.col("items") * smaller))).alias("cramers_v"),
    )
