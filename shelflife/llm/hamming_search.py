"""Exact nearest binary codes by incremental multi-index hashing.

A code is cut into m segments, and every code is indexed under each segment's
value.  A search probes the values at distance 0 from the query's segments, one
segment after the other, then those at distance 1, and so on.  A code not met
differs by more than the probed distance in every segment tried so far: once the
k-th nearest code found is closer than the sum of these, the result is exact and
the query is finished.

Probes are thousands per query, so they never become rows.  The codes are dealt into
shards of bounded size, each shard is indexed and searched in one task, and only
the nearest codes of every shard are shuffled and merged.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.common import materialize

BITS = 64
SHARDS = 8
SHARD_CODES = 1 << 16
QUERIES_TOGETHER = 1 << 15
PROBES_HELD = 1 << 20
_U = np.uint64
_NONE = (BITS + 1) << 32


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i tells whether component i is positive (missing ones are not)."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.when(
        F.get(vector, i) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)
    ).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _segments(codes: int) -> list[tuple[int, int]]:
    """Start and width of the segments, which have about as many values as there are codes."""
    count = math.ceil(BITS / min(16, max(4, round(math.log2(max(2, codes))))))
    cuts = [BITS * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in itertools.pairwise(cuts)]


def _merge(best: np.ndarray, query: np.ndarray, found: np.ndarray) -> None:
    """Take what was ``found`` for each ``query`` into its sorted row of ``best``."""
    order = np.lexsort((found, query))
    query, found = query[order], found[order]
    rows, first, of = np.unique(query, return_index=True, return_inverse=True)
    turn = np.arange(len(query)) - first[of]
    near = turn < best.shape[1]
    fresh = np.full((len(rows), best.shape[1]), _NONE)
    fresh[of[near], turn[near]] = found[near]
    both = np.sort(np.concatenate([best[rows], fresh], axis=1), axis=1)
    # A code can be met in several segments.
    both[:, 1:][both[:, 1:] == both[:, :-1]] = _NONE
    best[rows] = np.sort(both, axis=1)[:, : best.shape[1]]


def nearest_in_shard(codes: np.ndarray, asked: np.ndarray, keep: int) -> np.ndarray:
    """Per query a row of its ``keep`` nearest codes, as distance * 2**32 + position in ``codes``.

    Ties go to the smaller position.  Rows with fewer codes are filled up with a distance over 64.
    """
    best = np.full((len(asked), keep), _NONE)
    segments = _segments(len(codes))
    index = []
    for start, width in segments:
        values = (codes >> _U(start)) & _U((1 << width) - 1)
        order = np.argsort(values, kind="stable")
        index.append((order, np.searchsorted(values[order], np.arange((1 << width) + 1, dtype=_U))))
    active = np.arange(len(asked))
    for radius in range(max(width for _, width in segments) + 1):
        for s, (start, width) in enumerate(segments):
            flips = np.asarray([sum(1 << b for b in bits)
                                for bits in itertools.combinations(range(width), radius)], dtype="int64")
            order, starts = index[s]
            own = ((asked[active] >> _U(start)) & _U((1 << width) - 1)).astype("int64")
            step = max(1, PROBES_HELD // max(1, len(flips)))
            for k in range(0, len(active), step):
                values = (own[k : k + step, None] ^ flips).ravel()
                probe = np.flatnonzero(starts[values] < starts[values + 1])
                first, sizes = starts[values[probe]], np.diff(starts)[values[probe]]
                ends = np.cumsum(sizes)
                # Values with many codes are looked up a few probes at a time.
                cuts = np.flatnonzero(np.diff(ends // PROBES_HELD, prepend=0, append=-1))
                for a, b in itertools.pairwise([0, *cuts.tolist()]):
                    if a == b:
                        continue
                    n = sizes[a:b]
                    at = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    query = active[k + np.repeat(probe[a:b] // len(flips), n)]
                    met = order[at]
                    apart = np.bitwise_count(codes[met] ^ asked[query]).astype("int64")
                    near = apart <= best[query, -1] >> 32
                    _merge(best, query[near], (apart[near] << 32) + met[near])
            # Codes not met yet differ by more than the radius up to this segment, by the radius behind it.
            active = active[best[active, -1] >> 32 > len(segments) * radius + s]
            if not len(active):
                return best
    return best


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, id, distance, rank``: the ``k`` nearest other rows of ``codes`` for each query.

    Both tables have ``id`` and a 64-bit ``code``; rows with a NULL in either are
    left out, and repeated rows count once.  Ties go to the smaller id.  A query does
    not find its own id.  If there are fewer than ``k`` other rows, all are returned.
    """
    # One more than asked for, as a query may meet itself.
    keep = k + 1
    of_code = Window.partitionBy("code").orderBy("id")
    known = materialize(
        codes.select("id", "code").dropna().distinct()
        .withColumn("n", F.row_number().over(of_code)).where(F.col("n") <= keep).drop("n"),
        "codes",
    )
    asked = materialize(
        queries.select(F.col("id").alias("query_id"), "code").dropna().distinct(), "queries"
    )
    wanted = materialize(asked.select(F.col("code").alias("query")).distinct(), "query-codes")
    shards = max(SHARDS, math.ceil(known.count() / SHARD_CODES))
    blocks = max(1, math.ceil(wanted.count() / QUERIES_TOGETHER))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(shard: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or some.empty:
            return pd.DataFrame({"query": [], "distance": [], "id": shard["id"].iloc[:0]})
        shard = shard.sort_values("id", ignore_index=True)
        query = some["query"].to_numpy()
        best = nearest_in_shard(shard["code"].to_numpy().view(_U), query.view(_U), keep)
        row, place = np.nonzero(best < _NONE)
        found = best[row, place]
        return pd.DataFrame({"query": query[row], "distance": found >> 32,
                             "id": shard["id"].array[found & 0xFFFFFFFF]})

    # Queries go to every shard; a shard is repeated only for each block of queries.
    dealt = known.select("id", "code", F.pmod(F.xxhash64("code"), F.lit(shards)).cast("int").alias("shard"),
                         numbers(blocks).alias("block"))
    sent = wanted.select("query", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"),
                         numbers(shards).alias("shard"))
    kind = known.schema["id"].dataType.simpleString()
    # Shards are small but take long to search, so the number of tasks is set by them, not by bytes.
    one, other = (t.repartition(shards * blocks, "shard", "block").groupBy("shard", "block")
                  for t in (dealt, sent))
    found = one.cogroup(other).applyInPandas(
        search, f"query long, distance int, id {kind}"
    )
    of_query = Window.partitionBy("query").orderBy("distance", "id")
    nearest = materialize(
        found.withColumn("n", F.row_number().over(of_query)).where(F.col("n") <= keep).drop("n"), "nearest"
    )
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        asked.join(nearest, F.col("code") == F.col("query")).where("id <> query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "id", "distance", "rank")
    )
