"""Products that stores throw out together on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.session import checkpoint_root

ONE_IN = 1000


def products_wasted_together(items: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``product_a, product_b, baskets, support, lift`` of pairs in one of every ``one_in`` baskets.

    A basket is the set of products of one store on one day; rows without a store, day
    or product do not count.  Product names are compared with single spaces and none at
    the ends.  A pair can only be frequent if both products are, so the rare ones go
    first: what is left of a basket is bounded by the number of frequent products.
    """
    checkpoint_root(items.sparkSession)
    basket = [S.RETAILER_DETAIL, S.DATE_COLLECTED]
    name = F.trim(F.regexp_replace(F.col(S.FOOD_DETAIL), " +", " "))
    held = items.dropna(subset=[*basket, S.FOOD_DETAIL]).select(
        *basket, name.alias("product")
    ).distinct().checkpoint()
    total = held.select(*basket).distinct().count()
    products = (
        held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") * one_in >= total).checkpoint()
    )
    frequent = held.join(products.select("product"), "product").groupBy(*basket).agg(
        F.sort_array(F.collect_list("product")).alias("products")
    )
    pairs = (
        frequent.select("products", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products")))
                .alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") * one_in >= total)
    )
    of = [products.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(x)) for x in "ab"]
    return pairs.join(of[0], "product_a").join(of[1], "product_b").select(
        "product_a", "product_b", "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        (F.col("baskets").cast("double") * F.lit(total) / (F.col("a") * F.col("b"))).alias("lift"),
    )
