"""Dashboard reports over the cleaned, published table.

They answer the questions the waste dashboard asks: which products and which
kinds of food are wasted most, what a wasted item is worth, and when items are
thrown out relative to their label date.  All values are grouped as stored
(already title-cased by the cleaning job) and repeated rows count each time.

Each report is one aggregation with map-side partial aggregation, so a hot
store or product is combined inside every map task before the shuffle.  Shares
need a total; where the grouped result is a small dimension (food types,
store kinds, four timing buckets) the total is a window over that result,
never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.functions.labels import TIMING_BUCKETS, percent, timing_bucket
from shelflife.operators.ranking import top_k, top_k_per_group, with_positions


def _everything() -> Window:
    """A window over the whole (already grouped, small) result."""
    return Window.partitionBy()


def top_wasted_products(df: DataFrame, k: int = 10, column: str = S.FOOD_DETAIL) -> DataFrame:
    """The ``k`` products with the most discarded items, ties by name in code-point order."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("items"))
    )
    ranked = top_k(counts, [F.col("items").desc(), F.col(column).asc()], k)
    return ranked.select("position", column, "items")


def top_wasted_products_by_value(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products whose items add up to the most dollars, ties by name.

    Values are added as decimals: sums of doubles depend on the order of the
    rows, which would break ties at random.
    """
    value = F.col(S.DOLLAR_VALUE).try_cast("decimal(18,6)")
    totals = (
        df.where(F.col(S.FOOD_DETAIL).isNotNull())
        .groupBy(S.FOOD_DETAIL)
        .agg(F.sum(value).cast("double").alias("total_value"), F.count(F.lit(1)).alias("items"))
        .where(F.col("total_value").isNotNull())
    )
    ranked = top_k(totals, [F.col("total_value").desc(), F.col(S.FOOD_DETAIL).asc()], k)
    return ranked.select("position", S.FOOD_DETAIL, "total_value", "items")


def items_and_share(df: DataFrame, column: str) -> DataFrame:
    """Items per non-NULL value of a small dimension and each value's percentage of them."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return counts.select(column, "items", percent("items", F.sum("items").over(_everything())).alias("pct"))


def waste_by_food_type(df: DataFrame) -> DataFrame:
    """Items and percentage per food type."""
    return items_and_share(df, S.FOOD_TYPE)


def waste_by_retailer_type(df: DataFrame) -> DataFrame:
    """Items, share, total and average dollar value per kind of store."""
    grouped = (
        df.where(F.col(S.RETAILER_TYPE).isNotNull())
        .groupBy(S.RETAILER_TYPE)
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(S.DOLLAR_VALUE).alias("total_value"),
            F.count(S.DOLLAR_VALUE).alias("valued_items"),
        )
    )
    return grouped.select(
        S.RETAILER_TYPE,
        "items",
        percent("items", F.sum("items").over(_everything())).alias("pct"),
        "total_value",
        F.try_divide("total_value", "valued_items").alias("avg_value"),
    )


def average_item_value(df: DataFrame) -> DataFrame:
    """Items with a dollar value and their mean value; NULL mean when none has one."""
    return df.agg(
        F.count(S.DOLLAR_VALUE).alias("valued_items"),
        F.try_divide(F.sum(S.DOLLAR_VALUE), F.count(S.DOLLAR_VALUE)).alias("avg_value"),
    )


def value_by_food_type(df: DataFrame) -> DataFrame:
    """Per food type: items, items with a value, their total and their average."""
    grouped = (
        df.where(F.col(S.FOOD_TYPE).isNotNull())
        .groupBy(S.FOOD_TYPE)
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count(S.DOLLAR_VALUE).alias("valued_items"),
            F.sum(S.DOLLAR_VALUE).alias("total_value"),
        )
    )
    return grouped.select(
        S.FOOD_TYPE,
        "items",
        "valued_items",
        "total_value",
        F.try_divide("total_value", "valued_items").alias("avg_value"),
    )


def expiry_timing(df: DataFrame, days: str = S.DAYS_TO_EXPIRY) -> DataFrame:
    """Exactly four rows: items thrown out before, on, after the label date or unknown, with shares."""
    bucket = timing_bucket(days)
    wide = df.agg(
        F.count(F.lit(1)).alias("all_items"),
        *[F.count_if(bucket == b).cast("long").alias(b) for b in TIMING_BUCKETS],
    )
    rows = F.array(
        *[F.struct(F.lit(b).alias("timing"), F.col(b).alias("items")) for b in TIMING_BUCKETS]
    )
    return wide.select("all_items", F.explode(rows).alias("r")).select(
        "r.timing", "r.items", percent("r.items", "all_items").alias("pct")
    )


def _timing_by(df: DataFrame, key: Column | str, name: str, days: str = S.DAYS_TO_EXPIRY) -> DataFrame:
    """Timing buckets per key: one aggregation per key, then one row per non-empty bucket.

    Every bucket's count and the key's total come from the same grouped row,
    so shares need no window and the job shuffles once.
    """
    bucket = timing_bucket(days)
    keyed = df.withColumn(name, F.col(key) if isinstance(key, str) else key)
    per_key = (
        keyed.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("key_items"),
            F.sum(days).alias("days_sum"),
            F.count(days).alias("days_n"),
            *[F.count_if(bucket == b).cast("long").alias(b) for b in TIMING_BUCKETS],
        )
    )
    buckets = F.array(
        *[F.struct(F.lit(b).alias("timing"), F.col(b).alias("items")) for b in TIMING_BUCKETS]
    )
    return (
        per_key.select(name, "key_items", "days_sum", "days_n", F.explode(buckets).alias("b"))
        .where(F.col("b.items") > 0)
        .select(
            name,
            F.col("b.timing").alias("timing"),
            F.col("b.items").alias("items"),
            percent("b.items", "key_items").alias("pct"),
            F.try_divide(F.col("days_sum").cast("double"), F.col("days_n")).alias("mean_days"),
        )
    )


def expiry_timing_by_food_type(df: DataFrame) -> DataFrame:
    """Timing buckets per food type, each type's shares summing to 100."""
    return _timing_by(df, S.FOOD_TYPE, S.FOOD_TYPE).drop("mean_days")


def expiry_timing_by_retailer_type(df: DataFrame) -> DataFrame:
    """Timing buckets per kind of store."""
    return _timing_by(df, S.RETAILER_TYPE, S.RETAILER_TYPE).drop("mean_days")


def expiry_timing_by_label_type(df: DataFrame) -> DataFrame:
    """Timing buckets per label wording, with the wording's mean days to expiry."""
    return _timing_by(df, S.LABEL_TYPE, S.LABEL_TYPE)


def month_of(c: str = S.DATE_COLLECTED) -> Column:
    """First day of the value's calendar month."""
    return F.trunc(F.col(c), "month")


def expiry_timing_by_month(df: DataFrame) -> DataFrame:
    """Timing buckets per collection month."""
    return _timing_by(df, month_of(), "month").drop("mean_days")


def days_to_expiry_histogram(df: DataFrame, days: str = S.DAYS_TO_EXPIRY) -> DataFrame:
    """Items per whole-day difference between collection and label date."""
    return (
        df.where(F.col(days).isNotNull())
        .groupBy(days)
        .agg(F.count(F.lit(1)).alias("items"))
    )


def mean_days_to_expiry_by_product(df: DataFrame, days: str = S.DAYS_TO_EXPIRY) -> DataFrame:
    """Per product: dated items and the mean, smallest and largest days to expiry."""
    return (
        df.where(F.col(S.FOOD_DETAIL).isNotNull() & F.col(days).isNotNull())
        .groupBy(S.FOOD_DETAIL)
        .agg(
            F.count(F.lit(1)).alias("dated_items"),
            F.avg(days).alias("mean_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
        )
    )


def daily_collected_counts(df: DataFrame) -> DataFrame:
    """Items and dollar value per collection day (NULL day included): the day-partition sizes."""
    return df.groupBy(S.DATE_COLLECTED).agg(
        F.count(F.lit(1)).alias("items"), F.sum(S.DOLLAR_VALUE).alias("total_value")
    )


def monthly_waste_trend(df: DataFrame) -> DataFrame:
    """Items and dollar value per collection month and food type."""
    return (
        df.where(F.col(S.DATE_COLLECTED).isNotNull())
        .groupBy(month_of().alias("month"), S.FOOD_TYPE)
        .agg(F.count(F.lit(1)).alias("items"), F.sum(S.DOLLAR_VALUE).alias("total_value"))
    )


def top_products_per_retailer_type(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most wasted products within each kind of store."""
    counts = (
        df.where(F.col(S.RETAILER_TYPE).isNotNull() & F.col(S.FOOD_DETAIL).isNotNull())
        .groupBy(S.RETAILER_TYPE, S.FOOD_DETAIL)
        .agg(F.count(F.lit(1)).alias("items"))
    )
    ranked = top_k_per_group(
        counts, [S.RETAILER_TYPE], [F.col("items").desc(), F.col(S.FOOD_DETAIL).asc()], k
    )
    return ranked.select(S.RETAILER_TYPE, "position", S.FOOD_DETAIL, "items")


def published_date_range_summary(
    df: DataFrame,
    start: dt.date | str = dt.date(2024, 1, 1),
    end: dt.date | str = dt.date(2024, 3, 31),
) -> DataFrame:
    """Per food type, for days collected in ``[start, end]``: items, value, mean days to expiry.

    The range is a plain comparison on the partition column, so on the
    day-partitioned table it prunes partitions and on Parquet files it is
    pushed into the scan.
    """
    start_d = F.lit(start).cast("date")
    end_d = F.lit(end).cast("date")
    in_range = df.where(
        (F.col(S.DATE_COLLECTED) >= start_d) & (F.col(S.DATE_COLLECTED) <= end_d)
    )
    return in_range.groupBy(S.FOOD_TYPE).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(S.DOLLAR_VALUE).alias("total_value"),
        F.avg(S.DAYS_TO_EXPIRY).alias("mean_days"),
    )


def store_waste_ranking(df: DataFrame) -> DataFrame:
    """Stores ranked by discarded items, with their share and dollar value.

    The grand total comes from the same grouped rows; ranking uses the
    distributed position operator, so neither step puts all stores in one task.
    """
    grouped = (
        df.where(F.col(S.RETAILER_DETAIL).isNotNull())
        .groupBy(S.RETAILER_DETAIL)
        .agg(F.count(F.lit(1)).alias("items"), F.sum(S.DOLLAR_VALUE).alias("total_value"))
    )
    ranked = with_positions(grouped, [F.col("items").desc(), F.col(S.RETAILER_DETAIL).asc()])
    total = ranked.agg(F.sum("items")).first()[0] or 0
    return ranked.select(
        S.RETAILER_DETAIL,
        "items",
        percent("items", F.lit(total)).alias("pct"),
        "total_value",
        "position",
    )


def reconcile_counts(published: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows per collection day on both sides of a load and their difference (cleaned - published).

    Both sides group by the same pair of plain keys (the day, or a placeholder
    when it is NULL, and whether it is NULL) and the full join uses that pair,
    so the join reuses the aggregations' partitioning instead of shuffling again.
    """
    no_day = F.col(S.DATE_COLLECTED).isNull().alias("_no_day")
    day = F.coalesce(F.col(S.DATE_COLLECTED), F.lit("1970-01-01").cast("date")).alias("_day")
    pub = published.groupBy(no_day, day).agg(F.count(F.lit(1)).alias("published_rows"))
    cln = cleaned.groupBy(no_day, day).agg(F.count(F.lit(1)).alias("cleaned_rows"))
    joined = pub.join(cln, ["_no_day", "_day"], "full")
    p = F.coalesce(F.col("published_rows"), F.lit(0))
    c = F.coalesce(F.col("cleaned_rows"), F.lit(0))
    return joined.select(
        F.when(~F.col("_no_day"), F.col("_day")).alias(S.DATE_COLLECTED),
        p.alias("published_rows"),
        c.alias("cleaned_rows"),
        (c - p).alias("difference"),
    )


def product_family(c: str = S.FOOD_DETAIL) -> Column:
    """The product's family: the last word of its name, lower-cased and made singular.

    Product names end in what the item is ("Greek Yogurt", "Vanilla Yogurts",
    "Unsweetened 2% Milk"), so the last word groups all yogurts together and
    all milks together.  Plurals fold with simple English rules: -ies -> -y,
    -oes -> -o, -sses -> -ss, and a final -s is dropped unless the word ends
    in -ss, -us or -is.  Words without a letter or digit are passed over; a name
    of nothing else is its own family.
    """
    words = F.split(F.trim(F.lower(F.col(c))), r"\s+")
    named = F.try_element_at(F.filter(words, lambda w: w.rlike(r"[\p{L}\p{N}]")), F.lit(-1))
    last = F.coalesce(
        F.regexp_replace(named, r"[^\p{L}\p{N}%]", ""), F.trim(F.lower(F.col(c)))
    )
    return (
        F.when(last.rlike(r"^.{2,}ies$"), F.regexp_replace(last, r"ies$", "y"))
        .when(last.rlike(r"^.{2,}oes$"), F.regexp_replace(last, r"oes$", "o"))
        .when(last.rlike(r"sses$"), F.regexp_replace(last, r"sses$", "ss"))
        .when(last.rlike(r"^.{2,}[^su]s$") & ~last.rlike(r"is$"), F.regexp_replace(last, r"s$", ""))
        .otherwise(last)
    )


def product_family_ranking(df: DataFrame) -> DataFrame:
    """Product families ranked by items wasted, with their products, share and dollar value."""
    # Two plain aggregation levels (per product, then per family) count the
    # distinct products without expanding every row for a distinct aggregate.
    per_product = (
        df.where(F.col(S.FOOD_DETAIL).isNotNull())
        .groupBy(S.FOOD_DETAIL)
        .agg(F.count(F.lit(1)).alias("items"), F.sum(S.DOLLAR_VALUE).alias("total_value"))
        .withColumn("family", product_family())
    )
    families = per_product.groupBy("family").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("products"),
        F.sum("total_value").alias("total_value"),
    )
    ranked = with_positions(families, [F.col("items").desc(), F.col("family").asc()])
    # The ranked families are checkpointed, so the total is a cheap scalar read.
    total = ranked.agg(F.sum("items")).first()[0] or 0
    return ranked.select(
        "position",
        "family",
        "items",
        percent("items", F.lit(total)).alias("pct"),
        "products",
        "total_value",
    )
