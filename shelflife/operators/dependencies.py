"""Which columns of a table identify its rows or decide another column.

Sets of columns are tried by size, and a set is tried only for what no smaller set within
it does already.  One pass tests many sets: every row is grouped once per set.  As a single
pair of rows refutes a dependency, small parts of the table are tested first and the whole
table only for what is left.

Rows that agree on a set agree on each of its columns.  So the table is dealt out by one
column that many sets share, and all of these are then grouped where the rows lie: each row
is moved once for the column, not once for every set.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.session import checkpoint_root

KEY = "*"
FIRST_LOOK_ROWS = 2_000
SECOND_LOOK_ROWS = 50_000
# Rows are dealt out by a column only if none of its values holds more than this share of them.
EVEN_SHARE = 0.02
GROUPED_ROWS_PER_TASK = 1_000_000

Wanted = dict[tuple[int, ...], set[int]]


def _refuted(rows: DataFrame, wanted: Wanted, width: int, dealt_by: str | None = None) -> set[tuple]:
    """(set, column) pairs that two rows contradict; column ``width`` stands for the whole row.

    ``rows`` has a hash per column in ``h``, the hash of the whole row coming last.  If rows
    are dealt out by the column ``dealt_by``, which all sets hold, they are grouped in place.
    """
    place = [dealt_by] if dealt_by else []
    sets = list(wanted)
    tried = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(list(chosen)).alias("columns"))
                      for n, chosen in enumerate(sets)])
    parts = F.transform("s.columns", lambda c: F.get("h", c))
    keyed = (
        rows.select(*place, "h", F.explode(tried).alias("s"))
        .select(*place, "h", "s.n", parts.alias("parts"))
        .where(F.forall("parts", lambda x: x.isNotNull()))
        .select(*place, "h", "n", F.xxhash64("parts").alias("x"), F.hash("parts").alias("y"))
    )
    values = [F.get("h", F.lit(c)) for c in range(width + 1)]
    groups = keyed.groupBy(*place, "n", "x", "y").agg(
        *[(F.min(v) != F.max(v)).alias(f"d{c}") for c, v in enumerate(values)]
    )
    found = groups.groupBy("n").agg(*[F.bool_or(f"d{c}").alias(f"d{c}") for c in range(width + 1)])
    return {(sets[r["n"]], c) for r in found.collect() for c in range(width + 1) if r[f"d{c}"]}


def _without(wanted: Wanted, wrong: set[tuple]) -> Wanted:
    left = {s: {c for c in cs if (s, c) not in wrong} for s, cs in wanted.items()}
    return {s: cs for s, cs in left.items() if cs}


def _shared_columns(wanted: Wanted, even: set[int]) -> list[tuple[int | None, Wanted]]:
    """The sets by a column that they share, out of ``even``; sets without one come last, under None."""
    found, left = [], dict(wanted)
    while held := Counter(c for s in left for c in s if c in even):
        column = min(held, key=lambda c: (-held[c], c))
        found.append((column, {s: cs for s, cs in left.items() if column in s}))
        left = {s: cs for s, cs in left.items() if column not in s}
    return [*found, (None, left)] if left else found


def column_dependencies(df: DataFrame, largest: int = 3) -> DataFrame:
    """``column_set, determines`` for every minimal set of up to ``largest`` columns.

    Rows agree on a set if no column in it is NULL and all are equal.  A set determines a
    column if rows that agree on it never have different values there, NULL aside; it is
    a key, shown as ``*``, if rows that agree on it are equal throughout, NULLs included.
    Values are compared by 64-bit hashes and groups by 96 bits.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    names = sorted(df.columns)
    width = len(names)
    hashes = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))) for c in names]
    # NULLs leave a row hash unchanged, so their places are hashed too.
    whole = F.xxhash64(*hashes, *[h.isNull() for h in hashes])
    rows = df.select(F.array(*hashes, whole).alias("h")).distinct().checkpoint()
    sample = rows.limit(FIRST_LOOK_ROWS).checkpoint()
    total = rows.count()
    seen = [r["h"] for r in sample.collect()]
    even = {c for c in range(width)
            if max(Counter(h[c] for h in seen if h[c] is not None).values(), default=0)
            <= EVEN_SHARE * len(seen)}
    one_in = max(1, math.ceil(total / SECOND_LOOK_ROWS))
    smaller: Wanted = {}
    for size in range(1, largest + 1):
        wanted = {}
        for chosen in combinations(range(width), size):
            known = set(chosen).union(*[
                done for part, done in smaller.items() if set(part) < set(chosen)
            ])
            left = set() if width in known else set(range(width + 1)) - known
            if left:
                wanted[chosen] = left
        if wanted:
            wanted = _without(wanted, _refuted(sample, wanted, width))
        # First all rows with some of a shared column's values, then all rows.
        for part in sorted({one_in, 1}, reverse=True):
            for column, sets in _shared_columns(wanted, even):
                if column is None:
                    if part == 1:
                        wanted = _without(wanted, _refuted(rows, sets, width))
                    continue
                tasks = math.ceil(total / part * len(sets) / GROUPED_ROWS_PER_TASK)
                dealt = (
                    rows.select(F.get("h", F.lit(column)).alias("shared"), "h")
                    .where(F.pmod("shared", F.lit(part)) == 0)
                    .repartition(max(tasks, spark.sparkContext.defaultParallelism), "shared")
                )
                wanted = _without(wanted, _refuted(dealt, sets, width, "shared"))
        smaller |= wanted
    found = [
        (",".join(names[c] for c in chosen), KEY if c == width else names[c])
        for chosen, columns in smaller.items() for c in columns
    ]
    return spark.createDataFrame(found, "column_set string, determines string")
