"""Approximate profiles for tables too large to count exactly, each in one pass.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), quantiles
its Greenwald-Khanna summaries (``percentile_approx``) and frequent products its
frequent-items sketches (``approx_top_k``).  All are mergeable aggregates
combined map-side, so a hot group never lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.operators.cleaning import unpivot_columns

# 2^14 registers give a relative standard deviation under 1%.
SKETCH_BITS = 14
# Frequent-items summaries are first merged in this many groups.
MERGE_GROUPS = 256
# Quantile summaries keep rank error within n / accuracy.
QUANTILE_ACCURACY = 1_000


def _distinct(column: str, bits: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, bits))


def approx_category_cardinality(
    df: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS, bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimated distinct non-NULL values per column."""
    long = unpivot_columns(df, columns)
    return long.groupBy("column_name").agg(
        _distinct("value", bits).alias("approx_cardinality")
    )


def approx_value_quantiles(
    df: DataFrame,
    column: str = S.DOLLAR_VALUE,
    quantiles: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per quantile with a value taken from the data, rank error at most n / accuracy."""
    qs = list(quantiles)
    agg = df.agg(F.percentile_approx(column, qs, accuracy).alias("values"))
    return agg.select(F.explode(_quantile_rows(qs)).alias("r")).select(
        F.col("r.quantile").cast("double").alias("quantile"),
        F.col("r.value").cast("double").alias("value"),
    )


def _quantile_rows(qs: Sequence[float]) -> Column:
    """(quantile, value) pairs from a ``values`` array; NULL values when there was no input."""
    return F.array(
        *[
            F.struct(F.lit(q).alias("quantile"), F.element_at("values", i + 1).alias("value"))
            for i, q in enumerate(qs)
        ]
    )


def approx_days_to_expiry_quantiles(
    df: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of days to expiry per food type, one row per type and quantile."""
    qs = list(quantiles)
    grouped = (
        df.where(F.col(S.FOOD_TYPE).isNotNull() & F.col(S.DAYS_TO_EXPIRY).isNotNull())
        .groupBy(S.FOOD_TYPE)
        .agg(F.percentile_approx(S.DAYS_TO_EXPIRY, qs, accuracy).alias("values"))
    )
    return grouped.select(S.FOOD_TYPE, F.explode(_quantile_rows(qs)).alias("r")).select(
        S.FOOD_TYPE,
        F.col("r.quantile").cast("double").alias("quantile"),
        F.col("r.value").cast("int").alias("value"),
    )


def approx_distinct_products_per_store(df: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct products per store; a store's sketch is merged across tasks."""
    return (
        df.where(F.col(S.RETAILER_DETAIL).isNotNull() & F.col(S.FOOD_DETAIL).isNotNull())
        .groupBy(S.RETAILER_DETAIL)
        .agg(_distinct(S.FOOD_DETAIL, bits).alias("approx_products"))
    )


def frequent_items(
    df: DataFrame, column: str, share: float = 0.01, capacity: int = 2000
) -> DataFrame:
    """Every non-NULL value holding at least ``share`` of the rows, with an estimated count.

    Estimates are never low and are high by at most n / (capacity + 1), so no
    value at or above the share is missed, and none below share * n less that
    error is reported.  ``share`` must be at least twice the relative error.
    """
    error = 1 / (capacity + 1)
    if share < 2 * error:
        raise ValueError(f"capacity {capacity} is too small for a share of {share}")
    # A sketch with room for m values errs by at most 3.5 / m and holds 3/4 m of them.
    tracked = F.lit(3 * (1 << math.ceil(math.log2(3.5 / error))) // 4)
    most = math.ceil(1 / (share - error))
    # Summed in two steps, so that no task merges the summaries of all others.
    parts = (
        df.where(F.col(column).isNotNull())
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part"))
        .agg(F.call_function("approx_top_k_accumulate", F.col(column), tracked).alias("summary"),
             F.count(F.lit(1)).alias("rows"))
    )
    # Grouped by a constant, as summaries of no rows at all cannot be combined.
    merged = parts.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "summary", tracked).alias("summary"),
        F.sum("rows").alias("rows"),
    )
    found = merged.select(
        "rows", F.explode(F.call_function("approx_top_k_estimate", "summary", F.lit(most))).alias("f")
    )
    return found.where(F.col("f.count") >= share * F.col("rows")).select(
        F.col("f.item").alias(column), F.col("f.count").alias("est_items")
    )


def approx_top_products(df: DataFrame, share: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Products holding at least ``share`` of the items, found in one bounded-memory pass."""
    return frequent_items(df, S.FOOD_DETAIL, share, capacity)
