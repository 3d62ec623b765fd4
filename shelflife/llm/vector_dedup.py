"""Near-duplicate vectors by spherical caps.

A random set of directions covers the sphere.  A vector belongs to the cap
around every direction whose inner product is within ``margin`` of its best
one.  Vectors close to each other rank the directions almost alike and meet in
at least one cap, where all their cosines are computed at once.  With about the
square root of the number of vectors as directions, a vector is sent to a
handful of caps, which hardly grows with the table.

Equal vectors are handled as one with a count.  A cap with many vectors is
cut into blocks that are compared pair by pair in separate tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife.llm.common import materialize, small_batches
from shelflife.llm.components import connected_components

MIN_COSINE = 0.98
MARGIN = 0.12
BLOCK_ROWS = 3000
TASK_ROWS = 10_000
MATRIX_ROWS = 1000


def directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Random unit vectors, one per row."""
    found = np.random.default_rng(seed).standard_normal((count, dimensions))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors).astype("float64")
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _links(units: np.ndarray, copies: np.ndarray, side: np.ndarray, earlier: list[np.ndarray],
           min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector counted here, and its smallest neighbour's place within the group.

    ``side`` tells the two blocks apart, whose vectors are compared across only.
    ``earlier`` lists the caps before this one that hold a vector: a pair that
    shares one of them is counted there.
    """
    near = np.empty((len(units), len(units)), dtype=bool)
    for at in range(0, len(units), MATRIX_ROWS):
        near[at : at + MATRIX_ROWS] = units[at : at + MATRIX_ROWS] @ units.T >= min_cosine
    np.fill_diagonal(near, False)
    if side.any() and not side.all():
        near &= side[:, None] != side[None, :]
    links, root = np.zeros(len(units), dtype="int64"), np.arange(len(units))
    # Most vectors are close to no other; the rest is done for those that are.
    some = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(some, some)]
    parts = [slice(at, at + MATRIX_ROWS) for at in range(0, len(some), MATRIX_ROWS)]
    least = np.arange(len(some))
    while True:
        before = least
        around = [np.where(near[p], before, len(some)).min(axis=1) for p in parts]
        least = np.minimum(before, np.concatenate([before[:0], *around]))
        least = least[least]
        if (least == before).all():
            break
    root[some] = some[least]
    known, at = np.unique(np.concatenate([np.zeros(0, "int32"), *[earlier[k] for k in some]]),
                          return_inverse=True)
    shared = np.zeros((len(some), len(known)), dtype="float32")
    shared[np.repeat(np.arange(len(some)), [len(earlier[k]) for k in some]), at] = 1
    for p in parts:
        links[some[p]] = (near[p] & (shared[p] @ shared.T == 0)) @ copies[some]
    return links, root


def near_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, margin: float = MARGIN, seed: int = 7
) -> DataFrame:
    """Per row of ``vec_id, embedding, label``: ``vec_id, n_links, component_id``.

    Two rows link if their labels are equal and their cosine is at least
    ``min_cosine``.  ``component_id`` is the smallest ``vec_id`` reachable by links.
    Rows with a NULL id or label, and vectors that are NULL, empty, zero or hold
    a NULL or non-finite value, link with nothing.  Repeated rows link with each
    other.  Vectors of other lengths than most never meet the others.
    """
    # Single precision is kept as it is: it takes half the room and loses nothing.
    given = vectors.schema["embedding"].dataType
    single = isinstance(given, T.ArrayType) and isinstance(given.elementType, T.FloatType)
    kind = "array<float>" if single else "array<double>"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast(kind).alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.coalesce((squares > 0) & (squares < float("inf")) & ~F.isnan(squares), F.lit(False))
    )
    rows = materialize(rows.withColumn("usable", usable), "vectors")
    classes = materialize(
        rows.where("usable").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    ).withColumn("class", F.monotonically_increasing_id())
    classes = materialize(classes, "vector-classes")
    total = classes.count()
    count = max(8, math.ceil(math.sqrt(total)))

    def list_caps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}
        for batch in small_batches(batches):
            for length, part in batch.groupby(batch["vector"].map(len)):
                if length not in known:
                    known[length] = directions(length, count, seed)
                score = _units(part["vector"]) @ known[length].T
                of, caps = np.nonzero(score >= score.max(axis=1, keepdims=True) - margin)
                lists = np.split(caps.astype("int32"), np.searchsorted(of, np.arange(1, len(part))))
                yield part.assign(caps=lists)

    members = materialize(
        classes.select("class", "copies", "label", "vector").mapInPandas(
            list_caps,
            f"class long, copies long, label {classes.schema['label'].dataType.simpleString()}, "
            f"vector {kind}, caps array<int>",
        ),
        "vector-caps",
    )
    group = ["label", "length", "cap"]
    listed = members.withColumn("length", F.size("vector")).withColumn("cap", F.explode("caps"))
    sizes = materialize(
        listed.groupBy(*group).count()
        .withColumn("parts", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")),
        "vector-cap-sizes",
    )
    # Only caps of several blocks are looked up; there are few, each with thousands of vectors.
    placed = (
        listed.join(F.broadcast(sizes.where("parts > 1").drop("count")), group, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("class"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("group", F.xxhash64(*group, F.least("part", "other"), F.greatest("part", "other")))
    )
    tasks = max(1, math.ceil(sizes.agg(F.sum(F.col("count") * F.col("parts"))).first()[0] or 0)
                // TASK_ROWS)

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, held in task.groupby("group"):
            if len(held) < 2:
                continue
            earlier = [x[x < cap] for x, cap in zip(held["caps"], held["cap"], strict=True)]
            part = held["part"].to_numpy()
            links, root = _links(_units(held["vector"]), held["copies"].to_numpy(),
                                 part != part[0], earlier, min_cosine)
            ids = held["class"].to_numpy()
            linked = (links > 0) | (root != np.arange(len(held)))
            found.append(pd.DataFrame({"a": ids, "b": ids[root], "links": links})[linked])
        empty = pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        return pd.concat([empty, *found])

    links = materialize(
        placed.select("class", "copies", "vector", "caps", "cap", "part", "group",
                      F.pmod("group", F.lit(tasks)).alias("task"))
        .groupBy("task").applyInPandas(compare, "a long, b long, links long"),
        "vector-links",
    )
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    joined = (
        classes.join(counts, "class", "left")
        .join(connected_components(links.select("a", "b")),
              F.col("class") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    joined = materialize(joined.drop("node"), "vector-components")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = joined.join(smallest, "component").select(
        "label", "vector", "component_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    linked = rows.where("usable").join(result, ["label", "vector"])
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").union(alone)
