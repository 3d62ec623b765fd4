"""Derived labels used by the reports: timing buckets, shares and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BEFORE = "before"
ON = "on"
AFTER = "after"
UNKNOWN = "unknown"
# The four timing buckets, in the order the dashboard shows them.
TIMING_BUCKETS = (BEFORE, ON, AFTER, UNKNOWN)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def timing_bucket(days: str | Column) -> Column:
    """'before' (> 0 days left), 'on' (0), 'after' (< 0) or 'unknown' (NULL)."""
    d = _col(days)
    return (
        F.when(d > 0, F.lit(BEFORE))
        .when(d == 0, F.lit(ON))
        .when(d < 0, F.lit(AFTER))
        .otherwise(F.lit(UNKNOWN))
    )


def percent(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` in double precision; NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def share_label(count: str | Column, pct: str | Column) -> Column:
    """Chart label ``'count (pct%)'`` with the percentage rounded half to even."""
    return F.format_string("%d (%d%%)", _col(count), F.bround(_col(pct), 0).cast("long"))
