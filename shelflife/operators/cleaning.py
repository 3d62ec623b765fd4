"""The cleaning transform and its steps, as plain DataFrame -> DataFrame functions.

``clean_items`` chains the steps in the order the cleaning job runs them:
drop unused columns, keep rows whose two date strings are exactly ten
characters, parse the dates, title-case three category columns and derive the
days between collection and the label date.  Every step is a narrow
transformation, so Catalyst collapses the chain into one filter and one
projection inside a single whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife import schema as S
from shelflife.functions import dates as D
from shelflife.functions.labels import days_between
from shelflife.functions.text import title_case


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def drop_columns(df: DataFrame, columns: Iterable[str] = S.UNUSED_COLUMNS) -> DataFrame:
    """Removes the listed columns; names the input lacks are ignored."""
    return df.drop(*columns)


def date_length_ok(df: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> Column:
    """Predicate of the job's date check: every date column is exactly ten characters.

    NULL fails whatever the column's type, so cleaning a cleaned table again
    removes the rows in which a date could not be parsed, and nothing else.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & D.has_ten_chars(c)
    return cond


def filter_date_length(df: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> DataFrame:
    """Keeps rows whose date columns are all exactly ten characters, untrimmed.

    NULL fails; values are neither changed nor parsed, so ``2024-02-30`` and
    ``01/12/2024`` pass while `` 2024-01-12`` (eleven characters) does not.
    """
    return df.where(date_length_ok(df, columns))


def date_length_ok_trimmed(columns: Sequence[str] = S.DATE_COLUMNS) -> Column:
    """Predicate of the profiling date check: ten characters after stripping white space."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & D.has_ten_chars_trimmed(c)
    return cond


def filter_date_length_trimmed(
    df: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS
) -> DataFrame:
    """Keeps rows whose date columns are ten characters once surrounding white space is stripped.

    The stored values are not trimmed.  Every row :func:`filter_date_length`
    keeps is kept here too.
    """
    return df.where(date_length_ok_trimmed(columns))


def parse_dates(df: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> DataFrame:
    """Parses each date column in place; an invalid value becomes NULL and its row stays."""
    return df.withColumns({c: D.parse_date_column(c, _dtype(df, c)) for c in columns})


def parse_dates_strict(df: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> DataFrame:
    """Parses each date column, or raises ValueError if a non-NULL value is not a valid date.

    All values are checked in one aggregation before anything is returned, so a
    caller that reads only a few rows cannot miss a bad one.  The error names the
    first failing column and its smallest bad value.
    """
    texts = [c for c in columns if not isinstance(_dtype(df, c), T.DateType)]
    if texts:
        bad = df.agg(*[
            F.min(F.when(D.parse_iso_date(F.col(c)).isNull(), F.col(c))).alias(c) for c in texts
        ]).first()
        for c in texts:
            if bad[c] is not None:
                raise ValueError(f"{c} holds a value that is not a valid yyyy-MM-dd date: {bad[c]!r}")
    return parse_dates(df, columns)


def drop_repeated_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row: rows delivered again unchanged go, corrections stay.

    Repeats are combined inside each map task first, so a row delivered very
    often costs no more than any other.
    """
    return raw.distinct()


def title_case_columns(
    df: DataFrame, columns: Sequence[str] = S.TITLE_CASED_COLUMNS
) -> DataFrame:
    """Title-cases the given category columns in place."""
    return df.withColumns({c: title_case(c) for c in columns})


def add_days_until_expiry(
    df: DataFrame,
    start: str = S.DATE_COLLECTED,
    end: str = S.LABEL_DATE,
    name: str = S.DAYS_TO_EXPIRY,
) -> DataFrame:
    """Adds label date minus collection date in days; positive means thrown out early."""
    return df.withColumn(name, days_between(start, end))


def clean_items(
    raw: DataFrame,
    drop: Iterable[str] = S.UNUSED_COLUMNS,
    date_columns: Sequence[str] = S.DATE_COLUMNS,
    title_columns: Sequence[str] = S.TITLE_CASED_COLUMNS,
) -> DataFrame:
    """The cleaning transform: drop, check date length, parse dates, title-case, add days.

    It neither deduplicates nor fills NULLs: repeated input rows stay repeated.
    """
    return (
        raw.transform(lambda d: drop_columns(d, drop))
        .transform(lambda d: filter_date_length(d, date_columns))
        .transform(lambda d: parse_dates(d, date_columns))
        .transform(lambda d: title_case_columns(d, title_columns))
        .transform(add_days_until_expiry)
    )


def conform_schema(df: DataFrame, target: T.StructType = S.DECLARED_SCHEMA) -> DataFrame:
    """Selects the declared fields in order and casts each to its declared type.

    Dates are parsed as :func:`parse_dates` parses them; other values are cast
    with ``try_cast`` so a value that does not fit becomes NULL.  A declared
    field the input lacks comes out as NULL.  No row is removed.
    """
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(D.parse_date_column(f.name, _dtype(df, f.name)).alias(f.name))
        elif _dtype(df, f.name) == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def rejection_audit(raw: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> DataFrame:
    """One row: rows entering the date check, rows it keeps and rows it removes.

    A single global aggregation, combined map-side; rows whose dates later
    parse to NULL count as kept.
    """
    keep = date_length_ok(raw, columns)
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(keep).cast("long").alias("rows_kept"),
    ).select("rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_rejected"))


def rejection_counters(raw: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> list[Column]:
    """Aggregates for ``DataFrame.observe``: rows in and rows kept by the date check."""
    keep = date_length_ok(raw, columns)
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(keep).cast("long").alias("rows_kept"),
    ]


def date_rejection_reasons(raw: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> DataFrame:
    """Rows per date column and reason (null, wrong_length, unparseable, valid) that occurs.

    Each row's reason is computed once per column in a projection, the columns
    are unpivoted, and a hash aggregation with at most eight groups counts
    them, combined inside every map task.  Each row counts once for each column.
    """
    reasons = raw.select(*[D.date_problem(c).alias(c) for c in columns])
    long = reasons.unpivot([], list(columns), "column_name", "reason")
    return long.groupBy("column_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Long form of ``columns``: one row per input row and column, values as strings."""
    casted = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns])
    return casted.unpivot(list(ids), list(columns), name, value)


def malformed_date_values(raw: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> DataFrame:
    """Each non-NULL raw date value that parsing turns into NULL, per column, with its row count."""
    long = unpivot_columns(raw, columns, value="raw_value")
    bad = long.where(F.col("raw_value").isNotNull() & D.parse_iso_date("raw_value").isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def reject_reason(df: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> Column:
    """Which date columns fail the length check: one column name, 'both', or NULL if none."""
    a, b = columns
    fail_a = ~D.has_ten_chars(a)
    fail_b = ~D.has_ten_chars(b)
    return (
        F.when(fail_a & fail_b, F.lit("both"))
        .when(fail_a, F.lit(a))
        .when(fail_b, F.lit(b))
    )


def rejected_rows(raw: DataFrame, columns: Sequence[str] = S.DATE_COLUMNS) -> DataFrame:
    """The raw rows the date check removes, unchanged, with ``reject_reason``."""
    return raw.where(~date_length_ok(raw, columns)).withColumn(
        "reject_reason", reject_reason(raw, columns)
    )
