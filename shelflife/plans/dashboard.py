"""The waste dashboard's figures, recomputed from the warehouse table in one pass.

The dashboard shows four things: the most wasted products, the share of
items per food type, when items are thrown out relative to their label date,
and the average value of a wasted item.  All four come from one GROUPING SETS
aggregation, so the table is scanned and shuffled once; each figure is then
a small selection from the checkpointed grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.functions.labels import percent, timing_bucket
from shelflife.operators.ranking import top_k
from shelflife.session import checkpoint_root

FIGURE_TOP_PRODUCTS = "top_products"
FIGURE_FOOD_TYPES = "food_type_share"
FIGURE_TIMING = "expiry_timing"
FIGURE_AVERAGE_VALUE = "average_item_value"


def reproduce_dashboard(df: DataFrame, k: int = 10) -> DataFrame:
    """Long-form dashboard: one row per figure and label with items, percent, value and position.

    ``value`` is the figure's dollar measure (total value per product or food
    type, average value for the headline figure).
    """
    grouped = (
        df.select(S.FOOD_DETAIL, S.FOOD_TYPE, timing_bucket(S.DAYS_TO_EXPIRY).alias("timing"), S.DOLLAR_VALUE)
        .groupingSets(
            [[S.FOOD_DETAIL], [S.FOOD_TYPE], ["timing"], []],
            S.FOOD_DETAIL,
            S.FOOD_TYPE,
            "timing",
        )
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(S.DOLLAR_VALUE).alias("total_value"),
            F.count(S.DOLLAR_VALUE).alias("valued_items"),
            F.grouping_id().alias("gid"),
        )
    )
    # Each figure needs different columns of the grouped rows, so without a
    # checkpoint column pruning would give every figure its own scan.  The
    # grouped rows are one per product plus a handful, far fewer than items.
    checkpoint_root(df.sparkSession)
    grouped = grouped.checkpoint(eager=True)
    # grouping_id bits: food_detail (4), food_type (2), timing (1); a set bit means "not grouped".
    products = grouped.where((F.col("gid") == 3) & F.col(S.FOOD_DETAIL).isNotNull())
    top = top_k(products, [F.col("items").desc(), F.col(S.FOOD_DETAIL).asc()], k).select(
        F.lit(FIGURE_TOP_PRODUCTS).alias("figure"),
        F.col(S.FOOD_DETAIL).alias("label"),
        "items",
        F.lit(None).cast("double").alias("pct"),
        F.col("total_value").alias("value"),
        "position",
    )
    small = Window.partitionBy()
    food_types = grouped.where((F.col("gid") == 5) & F.col(S.FOOD_TYPE).isNotNull()).select(
        F.lit(FIGURE_FOOD_TYPES).alias("figure"),
        F.col(S.FOOD_TYPE).alias("label"),
        "items",
        percent("items", F.sum("items").over(small)).alias("pct"),
        F.col("total_value").alias("value"),
        F.lit(None).cast("int").alias("position"),
    )
    timing = grouped.where(F.col("gid") == 6).select(
        F.lit(FIGURE_TIMING).alias("figure"),
        F.col("timing").alias("label"),
        "items",
        percent("items", F.sum("items").over(small)).alias("pct"),
        F.col("total_value").alias("value"),
        F.lit(None).cast("int").alias("position"),
    )
    headline = grouped.where(F.col("gid") == 7).select(
        F.lit(FIGURE_AVERAGE_VALUE).alias("figure"),
        F.lit("all items").alias("label"),
        "items",
        F.lit(None).cast("double").alias("pct"),
        F.try_divide("total_value", "valued_items").alias("value"),
        F.lit(None).cast("int").alias("position"),
    )
    if headline.isEmpty():
        # An empty table yields no grand-total group; the headline still reads 0 items.
        headline = df.sparkSession.createDataFrame(
            [(FIGURE_AVERAGE_VALUE, "all items", 0, None, None, None)], headline.schema
        )
    return top.unionByName(food_types).unionByName(timing).unionByName(headline)
