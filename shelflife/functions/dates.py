"""Date checks and parsing for raw date strings.

The cleaning job first keeps rows whose two date strings are exactly ten
characters long and only then parses them, so a ten-character value that is
not a real day (``2024-02-30``, ``01/12/2024``) survives the check and becomes
a NULL date.  Parsing never raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Four digits, hyphen, two digits, hyphen, two digits; nothing before or after.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Every character Python's str.strip() removes by default, i.e. the white space
# the raw-data profiles strip before measuring a date.  Derived from the rule
# itself rather than listed, so it stays exact for every Unicode version.
WHITESPACE_CHARS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Reasons a raw date value is or is not usable, as the date audit reports them.
REASON_NULL = "null"
REASON_WRONG_LENGTH = "wrong_length"
REASON_UNPARSEABLE = "unparseable"
REASON_VALID = "valid"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """The value as a string, whether it arrived as a string or as a date."""
    return _col(c).cast(T.StringType())


def has_ten_chars(c: str | Column) -> Column:
    """True when the value, untrimmed, is exactly ten characters; NULL fails."""
    return F.coalesce(F.length(as_text(c)) == 10, F.lit(False))


def strip_whitespace(c: str | Column) -> Column:
    """Removes leading and trailing white space (space, tab, line breaks, NBSP...)."""
    return F.btrim(as_text(c), F.lit(WHITESPACE_CHARS))


def has_ten_chars_trimmed(c: str | Column) -> Column:
    """True when the value is ten characters after stripping white space; NULL fails."""
    return F.coalesce(F.length(strip_whitespace(c)) == 10, F.lit(False))


def parse_iso_date(c: str | Column) -> Column:
    """Parses an exact ``yyyy-MM-dd`` string naming a real day; anything else is NULL.

    Once the shape is exact, a plain ``try_cast`` to date reads it the same way
    as ``try_to_date(c, 'yyyy-MM-dd')`` (impossible days such as 2023-02-29 or
    month 13 are NULL) and is cheaper, since it needs no formatter.
    """
    text = _col(c)
    return F.when(
        (F.length(text) == 10) & text.rlike(ISO_DATE_SHAPE),
        text.try_cast(T.DateType()),
    )


def parse_date_column(c: str, dtype: T.DataType) -> Column:
    """:func:`parse_iso_date` for a string column; a date column is kept as it is."""
    if isinstance(dtype, T.DateType):
        return F.col(c)
    return parse_iso_date(as_text(c))


def date_problem(c: str | Column) -> Column:
    """Classifies a raw date value as null, wrong_length, unparseable or valid."""
    text = as_text(c)
    return (
        F.when(text.isNull(), F.lit(REASON_NULL))
        .when(F.length(text) != 10, F.lit(REASON_WRONG_LENGTH))
        .when(parse_iso_date(text).isNull(), F.lit(REASON_UNPARSEABLE))
        .otherwise(F.lit(REASON_VALID))
    )
