"""Compress vectors into short codes by product quantisation in whole numbers.

Components become integers, vectors are cut into parts, and each part is replaced by
the number of the nearest entry of its codebook, which rounds of k-means refine.  All
arithmetic is exact, so codes do not depend on how rows lie or in which order sums run.

Dot products use floating-point matrix products all the same: integers are broken into
limbs so small that every product sum stays below 2**53, where doubles are exact, and
the limbs' products are put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Squared distances of larger components would not fit 64 bits.
LARGEST = 1 << 15


def _limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Doubles below 2**width in magnitude whose sum, each shifted by its place, is ``values``."""
    found = []
    while np.abs(values).max(initial=0) >= 1 << width:
        found.append((values & ((1 << width) - 1)).astype("float64"))
        values = values >> width
    return [*found, values.astype("float64")]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact wherever the result fits 64 bits."""
    width = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), dtype="int64")
    right = _limbs(b, width)
    for i, x in enumerate(_limbs(a, width)):
        for j, y in enumerate(right):
            if width * (i + j) < 64:
                total += (x @ y.T).astype("int64") << (width * (i + j))
    return total


def nearest_entries(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row and part: the nearest entry, ties to the lowest, and its squared distance.

    ``values`` is rows x parts x components, ``codebooks`` parts x entries x components.
    """
    codes = np.empty(values.shape[:2], dtype="int64")
    errors = np.empty(values.shape[:2], dtype="int64")
    for part, entries in enumerate(codebooks):
        rows = np.ascontiguousarray(values[:, part])
        apart = (entries * entries).sum(axis=1) - 2 * exact_products(rows, entries)
        codes[:, part] = apart.argmin(axis=1)
        errors[:, part] = apart.min(axis=1) + (rows * rows).sum(axis=1)
    return codes, errors


def _rows(batch: pa.RecordBatch, codebooks: np.ndarray) -> np.ndarray:
    values = batch.column("parts").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, codebooks.shape[0], codebooks.shape[2])


def _refined(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean of its parts, rounded down.

    Tasks send one sum per entry and component, so what reaches the driver has a fixed size.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype="int64")
        for batch in batches:
            values = _rows(batch, codebooks)
            codes, _ = nearest_entries(values, codebooks)
            for part in range(parts):
                chosen = (np.arange(entries)[:, None] == codes[:, part]).astype("int64")
                sums[part, :, 0] += chosen.sum(axis=1)
                sums[part, :, 1:] += exact_products(chosen, values[:, part].T)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots, pa.int64()), pa.array(sums.ravel()[slots], pa.int64())],
            names=["slot", "total"],
        )

    sums = np.zeros(parts * entries * (width + 1), dtype="int64")
    for slot, total in table.select("parts").mapInArrow(add_up, "slot long, total long").groupBy(
        "slot"
    ).agg(F.sum("total")).collect():
        sums[slot] = total
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, :1]
    return np.where(used > 0, sums[:, :, 1:] // np.maximum(used, 1), codebooks)


def whole_numbers(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, parts``: usable vectors with components floor(scale * x), stored.

    Left out are vectors that are NULL or empty, hold a NULL, non-finite or far too
    large component, have a length that is no multiple of ``parts``, or another length
    than the usable vector with the smallest id.
    """
    length = F.size("embedding")
    usable = vectors.where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
        & (length > 0) & (length % parts == 0)
    )
    common = usable.agg(F.min_by(length, F.struct("vec_id", length))).first()[0]
    return materialize(
        usable.where(length == F.lit(common)).select(
            "vec_id", "label",
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"),
        ),
        "whole-vectors",
    )


def train_codebooks(
    table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (parts x entries x components) of a table made by :func:`whole_numbers`.

    They start as the parts of the vectors with the smallest ids.  With fewer vectors
    than ``entries`` there are as many entries as vectors.
    """
    first = table.orderBy("vec_id", "parts").limit(entries).collect()
    start = np.array([r["parts"] for r in first], dtype="int64")
    codebooks = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _refined(table, codebooks)
    return codebooks


def encode(table: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every row: two hex digits per part, summed distances."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(_rows(batch, codebooks), codebooks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([row.tobytes().hex() for row in codes.astype("uint8")], pa.string()),
                 pa.array(errors.sum(axis=1), pa.int64())],
                names=["vec_id", "label", "code", "error"],
            )

    kinds = [table.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    return table.mapInArrow(
        assign, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long"
    )


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place, as decimal text."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, **options) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` per usable vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``label_error`` is the error of all vectors with the same label, NULL labels
    together.  Unusable vectors (see :func:`whole_numbers`) have no row, repeated rows
    one each, and a table without a usable vector gives no rows.
    """
    table = whole_numbers(vectors)
    if table.isEmpty():
        return table.selectExpr("vec_id", "label", "'' AS code", "0L AS error", "0L AS label_error",
                                "'' AS codebooks_sha256")
    codebooks = train_codebooks(table, **options)
    coded = materialize(encode(table, codebooks), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        *coded.columns, "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
