"""Data-quality reports on deliveries and rows: late files, repeats and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.functions.dates import parse_iso_date
from shelflife.functions.labels import percent

# A row collected more than this many days before its file arrived counts as late.
LATE_AFTER_DAYS = 30


def delivery_lag_by_file(records: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivered file: records, their collection-day range and how late the file arrived.

    ``records`` are landed rows with lineage (path, modification_time).  The lag
    of a record is the file's arrival day minus its collection day; records
    without a readable collection day have no lag.  Files whose rows are mostly
    late tell the republishing job how far back to reopen day partitions.
    """
    collected = parse_iso_date(S.DATE_COLLECTED)
    lag = F.datediff(F.to_date("modification_time"), collected)
    return (
        records.groupBy("path", "modification_time")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(collected).alias("dated_records"),
            F.min(collected).alias("first_collected"),
            F.max(collected).alias("last_collected"),
            F.max(lag).alias("max_lag_days"),
            F.count_if(lag > late_after_days).cast("long").alias("late_records"),
        )
        .select(
            "path",
            F.col("modification_time").alias("arrived"),
            "records",
            "dated_records",
            "first_collected",
            "last_collected",
            "max_lag_days",
            "late_records",
        )
    )


def late_rows_by_day(records: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per collection day: rows delivered for it, rows that arrived late, and the largest lag.

    ``records`` are landed rows with lineage (the file's modification_time).
    A row is late when its file arrived more than ``late_after_days`` days
    after its collection day; rows without a readable collection day are left
    out.  The days with late rows are the ones a partial republish reopens.
    """
    collected = parse_iso_date(S.DATE_COLLECTED)
    lag = F.datediff(F.to_date("modification_time"), collected)
    return (
        records.where(collected.isNotNull())
        .groupBy(collected.alias(S.DATE_COLLECTED))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > late_after_days).cast("long").alias("late_rows"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def repeated_raw_rows(raw: DataFrame) -> DataFrame:
    """Ids that occur on more than one raw row: exact repeats versus ids reused by other items.

    One row per non-NULL id with at least two rows: ``rows`` counts them and
    ``versions`` the distinct row contents among them; kind is
    'exact_repeat' when every row is identical and 'reused_id' otherwise.

    Rows are compared by a digest instead of all their values: two xxhash64
    and one murmur3 hash over the values and their NULL pattern (160 bits), so
    the shuffle moves about 30 bytes per row rather than whole rows.  A false
    match would need two different rows of the same id to agree on all three
    hashes.  Both steps are aggregations combined map-side, so a hot id stays
    cheap.
    """
    cols = [F.col(c) for c in raw.columns]
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    digest = [
        F.xxhash64(*cols, nulls).alias("d1"),
        F.hash(*cols, nulls).alias("d2"),
        F.xxhash64(*reversed(cols), nulls).alias("d3"),
    ]
    versions = (
        raw.where(F.col(S.ID).isNotNull())
        .groupBy(S.ID, *digest)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = versions.groupBy(S.ID).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") > 1).select(
        S.ID,
        "rows",
        "versions",
        F.when(F.col("versions") == 1, F.lit("exact_repeat")).otherwise(F.lit("reused_id")).alias("kind"),
    )


# Texts that stand for a missing value in delivered files.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_schema(values: DataFrame) -> DataFrame:
    """Per column name: the narrowest type that all its values fit, its records and missing values.

    ``values`` holds ``column_name, value`` as text, with a NULL value where a
    column has no record.  Spaces and tabs around a value do not count.  The
    types are bigint, date (yyyy-MM-dd), double and string, tried in that
    order, and void for a column without values.
    """
    text = F.btrim("value", F.lit(" \t"))
    v = F.col("v")
    fits = {
        "bigint": v.rlike(_WHOLE) & v.try_cast("bigint").isNotNull(),
        "date": parse_iso_date(v).isNotNull(),
        "double": v.rlike(_DECIMAL),
    }
    given = F.when(~text.isin(*MISSING_VALUES), text)
    columns = (
        values.select("column_name", F.col("value").isNotNull().alias("is_record"), given.alias("v"))
        .groupBy("column_name")
        .agg(
            F.count_if("is_record").cast("long").alias("records"),
            F.count("v").alias("given"),
            *[F.count_if(fit).alias(f"_{name}") for name, fit in fits.items()],
        )
    )
    inferred = F.when(F.col("given") == 0, F.lit("void"))
    for name in fits:
        inferred = inferred.when(F.col(f"_{name}") == F.col("given"), F.lit(name))
    return columns.select(
        "column_name",
        inferred.otherwise(F.lit("string")).alias("inferred_type"),
        "records",
        (F.col("records") - F.col("given")).alias("missing_values"),
    )


COORDINATE_STATUSES = ("missing", "zero", "swapped", "ok")


def coordinate_quality(df: DataFrame, lat_sign: int = 1, long_sign: int = -1) -> DataFrame:
    """Items per pickup-coordinate status, with shares: missing, zero, swapped or ok.

    'missing' has a NULL coordinate, 'zero' a coordinate equal to 0, 'swapped'
    has latitude and longitude with each other's expected sign (the collection
    area lies where latitude has ``lat_sign`` and longitude ``long_sign``), and
    every other row is 'ok'.  Exactly four rows, from one global aggregation.
    """
    lat, lon = F.col(S.LAT), F.col(S.LONG)
    status = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat == 0) | (lon == 0), F.lit("zero"))
        .when((F.signum(lat) == long_sign) & (F.signum(lon) == lat_sign), F.lit("swapped"))
        .otherwise(F.lit("ok"))
    )
    wide = df.agg(
        F.count(F.lit(1)).alias("all_items"),
        *[F.count_if(status == s).cast("long").alias(s) for s in COORDINATE_STATUSES],
    )
    rows = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("items")) for s in COORDINATE_STATUSES])
    return wide.select("all_items", F.explode(rows).alias("r")).select(
        "r.status", "r.items", percent("r.items", "all_items").alias("pct")
    )


VALUE_STATUSES = ("missing", "zero", "negative", "high", "ok")
# A discarded grocery item worth more than this many dollars is worth a second look.
HIGH_VALUE = 100.0


def dollar_value_quality(df: DataFrame, high: float = HIGH_VALUE) -> DataFrame:
    """Items per dollar-value status, with shares: missing, zero, negative, high or ok.

    'high' is a value above ``high`` dollars.  Exactly five rows, from one
    global aggregation combined map-side.
    """
    v = F.col(S.DOLLAR_VALUE)
    status = (
        F.when(v.isNull() | F.isnan(v), F.lit("missing"))
        .when(v == 0, F.lit("zero"))
        .when(v < 0, F.lit("negative"))
        .when(v > F.lit(high), F.lit("high"))
        .otherwise(F.lit("ok"))
    )
    wide = df.agg(
        F.count(F.lit(1)).alias("all_items"),
        *[F.count_if(status == s).cast("long").alias(s) for s in VALUE_STATUSES],
    )
    rows = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("items")) for s in VALUE_STATUSES])
    return wide.select("all_items", F.explode(rows).alias("r")).select(
        "r.status", "r.items", percent("r.items", "all_items").alias("pct")
    )
