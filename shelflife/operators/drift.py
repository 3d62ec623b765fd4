"""Deliveries whose mix of categories differs from all earlier ones by more than chance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife import schema as S
from shelflife.session import checkpoint_root

# One false alarm is expected at most once in this many runs over half of all comparisons.
CERTAINTY = 200


def delivery_drift(records: DataFrame, columns: Sequence[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """``path, column_name, records, distance, threshold, drifted`` per file and category column.

    ``records`` are landed rows with ``path`` and ``modification_time``.  ``distance`` is half
    the summed difference between each value's share in the file and in all records of
    earlier files, NULL being a value.  ``threshold`` bounds what chance alone would give,
    over all files and columns together; the first file has neither.

    Records are counted per file and value first.  What follows works on those counts:
    values a file lacks need no row, as their shares are what the others leave of 1.
    """
    checkpoint_root(records.sparkSession)
    file = ["modification_time", "path"]
    counts = (
        records.select(*file, *columns).unpivot(file, list(columns), "column_name", "value")
        .groupBy(*file, "column_name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    # One row per file and column.
    in_column = Window.partitionBy("column_name").orderBy(*file)
    earlier = in_column.rowsBetween(Window.unboundedPreceding, -1)
    of_value = Window.partitionBy("column_name", "value").orderBy(*file)
    seen = counts.select(
        "*",
        F.coalesce(F.sum("n").over(of_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"),
    )
    files = counts.groupBy(*file, "column_name").agg(F.sum("n").alias("records")).withColumn(
        "earlier", F.coalesce(F.sum("records").over(earlier), F.lit(0))
    )
    join_on = [*file, "column_name"]
    share, past = F.col("n") / F.col("records"), F.try_divide("before", "earlier")
    measured = seen.join(files, join_on).groupBy(*join_on, "records", "earlier").agg(
        (0.5 * (F.sum(F.abs(share - past)) + 1 - F.sum(past))).alias("distance"),
        F.count_if(F.col("before") == 0).alias("new_values"),
    ).withColumn("values", F.sum("new_values").over(in_column)).checkpoint()
    compared = measured.where("earlier > 0").count()
    doubt = F.col("values") * math.log(2) + math.log(CERTAINTY * max(1, compared))
    threshold = F.when(F.col("earlier") > 0, F.sqrt(doubt / (2 * F.col("records")))
                       + F.sqrt(doubt / (2 * F.col("earlier"))))
    return measured.select(
        "path", "column_name", "records", "distance", threshold.alias("threshold"),
        F.coalesce(F.col("distance") > threshold, F.lit(False)).alias("drifted"),
    )
