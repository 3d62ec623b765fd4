"""Places where discarded items pile up, from pickup coordinates alone.

Positions are whole millionths of a degree, and items are neighbours if neither coordinate
differs by more than ``REACH``.  The map is cut into cells of that size, so neighbours lie in
adjacent cells and a cell holds at most ``REACH`` squared different positions, however many
items it has.  Only cells that have enough items around them can hold a hot item; with a
threshold of 0.5% there are at most 1,800 of those on any map.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.session import checkpoint_root
from shelflife.workers import ship_package_code

ship_package_code()

REACH = 200
HOT_SHARE = 0.005
PAIRS_AT_ONCE = 1 << 20


def _millionths(c: str) -> Column:
    """The coordinate in millionths of a degree, halves rounded away from zero."""
    return F.round(F.round(F.col(c), 6) * 1_000_000).cast("long")


def _around(cells: DataFrame) -> DataFrame:
    """Every row once for each of the nine cells at or next to its own, as ``at_x, at_y``."""
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    return cells.withColumn("step", F.explode(steps)).select(
        *cells.columns, (F.col("x") + F.col("step.i")).alias("at_x"), (F.col("y") + F.col("step.j")).alias("at_y")
    )


def _counts_in_reach(group: pd.DataFrame, inner: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Summed weight within reach of each ``inner`` position.

    Few positions are compared in pairs, many by running sums over a grid of the nine cells.
    """
    if len(group) * int(inner.sum()) <= PAIRS_AT_ONCE:
        x, y = group["lat"].to_numpy(), group["long"].to_numpy()
        near = (np.abs(x[inner, None] - x) <= REACH) & (np.abs(y[inner, None] - y) <= REACH)
        return near @ weight
    x = group["lat"].to_numpy() - (group["at_x"].iloc[0] - 1) * REACH
    y = group["long"].to_numpy() - (group["at_y"].iloc[0] - 1) * REACH
    grid = np.zeros((5 * REACH + 1, 5 * REACH + 1), dtype="int64")
    np.add.at(grid, (x + REACH + 1, y + REACH + 1), weight)
    total = grid.cumsum(axis=0).cumsum(axis=1)
    x, y = x[inner] + REACH, y[inner] + REACH
    low, high = REACH, REACH + 1
    return (total[x + high, y + high] - total[x - low, y + high]
            - total[x + high, y - low] + total[x - low, y - low])


def _hot_positions(near: DataFrame, needed: float) -> DataFrame:
    def find(group: pd.DataFrame) -> pd.DataFrame:
        inner = ((group["x"] == group["at_x"]) & (group["y"] == group["at_y"])).to_numpy()
        if not inner.any():
            return group.iloc[:0][["lat", "long", "n", "x", "y"]]
        found = _counts_in_reach(group, inner, group["n"].to_numpy())
        return group[inner][found >= needed][["lat", "long", "n", "x", "y"]]

    return near.groupBy("at_x", "at_y").applyInPandas(find, "lat long, long long, n long, x long, y long")


def _linked_cells(hot: DataFrame) -> DataFrame:
    """``x, y, at_x, at_y`` of adjacent cells with hot positions in reach of each other."""

    def find(group: pd.DataFrame) -> pd.DataFrame:
        own = ((group["x"] == group["at_x"]) & (group["y"] == group["at_y"])).to_numpy()
        if not own.any():
            return group.iloc[:0][["x", "y", "at_x", "at_y"]]
        touched = _counts_in_reach(group, np.ones(len(group), dtype=bool), own.astype("int64")) > 0
        return group[touched][["x", "y", "at_x", "at_y"]].drop_duplicates()

    return _around(hot).groupBy("at_x", "at_y").applyInPandas(find, "x long, y long, at_x long, at_y long")


def pickup_hot_spots(items: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """``first_lat, first_long, items, mean_lat, mean_long`` of each hot spot.

    An item is hot if it and its neighbours make up at least ``share`` of all items with
    valid coordinates; hot items within reach of each other, directly or by a chain,
    form one spot.  ``first_*`` is its southernmost, then westernmost position.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    valid = F.col(S.LAT).between(-90, 90) & F.col(S.LONG).between(-180, 180)
    places = (
        items.where(valid).groupBy(_millionths(S.LAT).alias("lat"), _millionths(S.LONG).alias("long"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("x", F.floor(F.col("lat") / REACH)).withColumn("y", F.floor(F.col("long") / REACH))
        .checkpoint()
    )
    needed = share * (places.agg(F.sum("n")).first()[0] or 0)
    cells = places.groupBy("x", "y").agg(F.sum("n").alias("n"))
    crowded = _around(cells).groupBy("at_x", "at_y").agg(F.sum("n").alias("n")).where(F.col("n") >= needed)
    near = _around(places).join(crowded.select("at_x", "at_y"), ["at_x", "at_y"])
    hot = _hot_positions(near, needed).checkpoint()

    # All hot positions of one cell are neighbours, so spots are made of whole cells.
    spot: dict[tuple[int, int], tuple[int, int]] = {}

    def root(cell: tuple[int, int]) -> tuple[int, int]:
        while spot.setdefault(cell, cell) != cell:
            cell = spot[cell]
        return cell

    for x, y, at_x, at_y in _linked_cells(hot).collect():
        spot[root((x, y))] = root((at_x, at_y))
    named = spark.createDataFrame([(*c, *root(c)) for c in list(spot)], "x long, y long, sx long, sy long")
    weight = F.sum("n")
    return hot.join(named, ["x", "y"]).groupBy("sx", "sy").agg(
        F.min(F.struct("lat", "long")).alias("first"), weight.alias("items"),
        (F.sum(F.col("lat") * F.col("n")) / weight / 1_000_000).alias("mean_lat"),
        (F.sum(F.col("long") * F.col("n")) / weight / 1_000_000).alias("mean_long"),
    ).select(F.col("first.lat").alias("first_lat"), F.col("first.long").alias("first_long"), "items",
             "mean_lat", "mean_long")
