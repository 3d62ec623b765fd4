"""Order-insensitive comparison of a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
}


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple], rel: float = 1e-9) -> None:
    """Both sides hold the same rows, in any order; doubles compare with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"row {i}: {ra} vs {re}"
        ok = all(_close(x, y, rel) for x, y in zip(ra, re))
        assert ok, f"row {i} differs:\n  got      {ra}\n  expected {re}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def spark_types(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def duck_types(rel) -> list[tuple[str, str]]:
    return [(n, DUCK_TO_SPARK.get(str(t), str(t))) for n, t in zip(rel.columns, rel.types)]
