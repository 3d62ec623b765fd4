"""Text normalisation for category columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: str | Column) -> Column:
    """Upper-cases the first character of each space-separated word and lower-cases the rest.

    Only the space character separates words: ``ready-to-eat`` becomes
    ``Ready-to-eat`` and ``BBQ wrap`` becomes ``Bbq Wrap``; doubled and trailing
    spaces stay where they are.  NULL stays NULL, and applying it twice gives
    the same result as applying it once.
    """
    return F.initcap(F.col(c) if isinstance(c, str) else c)
