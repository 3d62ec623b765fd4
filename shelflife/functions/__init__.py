"""Column-level functions: date checks and parsing, text casing, labels."""

from shelflife.functions.dates import (
    date_problem,
    has_ten_chars,
    has_ten_chars_trimmed,
    parse_date_column,
    parse_iso_date,
    strip_whitespace,
)
from shelflife.functions.labels import days_between, percent, share_label, timing_bucket
from shelflife.functions.text import title_case

__all__ = [
    "date_problem",
    "days_between",
    "has_ten_chars",
    "has_ten_chars_trimmed",
    "parse_date_column",
    "parse_iso_date",
    "percent",
    "share_label",
    "strip_whitespace",
    "timing_bucket",
    "title_case",
]
