"""Profiles of the raw table: shape, distinct values and per-category counts and shares.

Every per-column statistic runs over one long (unpivoted) form of the seven
categorical columns, so a profile costs one scan and one aggregation however
many columns it covers.  Values compare exactly as stored: no title-casing,
so ``Perishable`` and ``perishable`` are two categories, and NULL is left out
of cardinalities, counts and shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.functions.labels import percent, share_label
from shelflife.functions.text import title_case
from shelflife.operators.cleaning import date_length_ok, unpivot_columns
from shelflife.operators.ranking import top_k, with_positions
from shelflife.session import checkpoint_root


def table_profile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row per stage ('raw', 'cleaned') and column: position, name, type and the stage's size.

    ``cleaned`` supplies the cleaned schema; both row counts come from one
    aggregation over ``raw`` (the cleaned rows are exactly the rows the date
    check keeps), so the table is scanned once.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(date_length_ok(raw)).cast("long").alias("cleaned_rows"),
    )
    entries = []
    for stage, frame, rows in (("raw", raw, "raw_rows"), ("cleaned", cleaned, "cleaned_rows")):
        fields = frame.schema.fields
        for i, f in enumerate(fields, start=1):
            entries.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.lit(i).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(rows).alias("row_count"),
                    F.lit(len(fields)).alias("column_count"),
                )
            )
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly, NULL included as one row."""
    return df.select(column).distinct()


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL (column_name, value) pairs of ``columns``, with the row's id."""
    ids = [S.ID] if S.ID in df.columns else []
    long = unpivot_columns(df, columns, ids=ids)
    return long.where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column and non-NULL value: rows, and rows with a non-NULL id."""
    long = _long_values(df, columns)
    id_count = F.count(S.ID) if S.ID in df.columns else F.lit(0)
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), id_count.cast("long").alias("id_count")
    )


def _column_totals(counts: DataFrame) -> DataFrame:
    """Per column: non-NULL rows and distinct non-NULL values.  One row per profiled column."""
    return counts.groupBy("column_name").agg(
        F.sum("rows").alias("column_rows"), F.count(F.lit(1)).alias("cardinality")
    )


def _with_column_totals(counts: DataFrame) -> DataFrame:
    """Per-value counts joined with their column's totals, reading the raw rows once.

    The counts are checkpointed first: otherwise the totals branch, which needs
    fewer columns, would plan a second scan and expansion of the raw rows.  The
    checkpoint holds one row per distinct value, a fraction of the raw table.
    The totals hold one row per profiled column, so broadcasting them is
    bounded by the number of columns, not by the data.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    return counts.join(F.broadcast(_column_totals(counts)), "column_name")


def category_cardinality(
    df: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS
) -> DataFrame:
    """Exact number of distinct non-NULL values per column."""
    long = _long_values(df, columns)
    return long.groupBy("column_name").agg(F.count_distinct("value").alias("cardinality"))


def category_counts(df: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column and value: items with a non-NULL id, ranked by that count within the column."""
    counts = value_counts(df, columns).select("column_name", "value", "id_count")
    return with_positions(
        counts, [F.col("id_count").desc(), F.col("value").asc()], partition_by=["column_name"]
    )


def category_shares(df: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column and value: rows, percentage of the column's non-NULL rows, and rank."""
    counts = _with_column_totals(value_counts(df, columns))
    shares = counts.select(
        "column_name", "value", "rows", percent("rows", "column_rows").alias("pct")
    )
    return with_positions(
        shares, [F.col("rows").desc(), F.col("value").asc()], partition_by=["column_name"]
    )


def share_labels(df: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """Count-plot labels ``'count (pct%)'`` per column and value."""
    counts = _with_column_totals(value_counts(df, columns))
    return counts.select(
        "column_name",
        "value",
        share_label("rows", percent("rows", "column_rows")).alias("label"),
    )


def profile_categories(df: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """The whole categorical profile in one aggregation: cardinality, id count, rows, share, label."""
    counts = _with_column_totals(value_counts(df, columns))
    pct = percent("rows", "column_rows")
    return counts.select(
        "column_name",
        "value",
        "cardinality",
        "id_count",
        "rows",
        pct.alias("pct"),
        share_label("rows", pct).alias("label"),
    )


def preview(df: DataFrame, n: int = 5, key: str = S.ID) -> DataFrame:
    """The first ``n`` rows by ``key`` (NULLs last), ties broken by the other columns in order."""
    order = [F.col(key).asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in df.columns if c != key
    ]
    ranked = top_k(df, order, n)
    return ranked.select("position", *df.columns)


def case_variants(df: DataFrame, column: str = S.FOOD_DETAIL) -> DataFrame:
    """Values written in several spellings that title-casing merges into one.

    One row per title-cased value with at least two distinct raw spellings:
    the number of spellings, the spellings in code-point order and the rows.
    One aggregation keyed by the title-cased value; each group's set holds
    only its distinct spellings, so a product with many rows costs no more.
    """
    merged = (
        df.where(F.col(column).isNotNull())
        .groupBy(title_case(column).alias("merged"))
        .agg(
            F.array_sort(F.collect_set(column)).alias("raw_values"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return merged.select(
        F.col("merged").alias(column),
        F.size("raw_values").cast("int").alias("spellings"),
        "raw_values",
        "rows",
    ).where(F.col("spellings") >= 2)
