"""Draw the documents whose wording is most like a target text collection.

Runs of one to three words are hashed into buckets.  A bucket's gain is the logarithm of
how much likelier the target uses it than the corpus does, and a document's weight is
the sum of its gains.  Adding Gumbel noise to the weights and taking the highest scores
draws documents without replacement, in proportion to their importance.

Texts are cut and counted with Arrow's column functions where they lie; only bucket
counts and one narrow row per document are shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.common import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
# Everything that is no ASCII digit or letter and not beyond ASCII; capitals are gone by then.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_BYTES = 4 << 20


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Copied runs of texts of a few megabytes, so that memory does not grow with the batch.

    They are copies because Arrow's ``ascii_lower`` misreads slices that were cast.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        held = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, held + _BLOCK_BYTES, side="right")))
        yield texts.take(pa.array(np.arange(start, end)))
        start = end


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and for every feature of all texts its bucket and the text it is from.

    Runs of words are spelt by pairs (shorter run, next word); each distinct pair is
    hashed once, by carrying on the checksum of the shorter run.
    """
    lists = pc.split_pattern_regex(
        pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")), BREAK
    )
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    encoded = words.filter(filled).dictionary_encode()
    owner = owner.filter(filled).to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype("int64")
    tails = np.array([b" " + w for w in encoded.dictionary.cast(pa.large_binary()).to_pylist()],
                     dtype=object)
    sums = np.fromiter((zlib.crc32(t[1:]) for t in tails), dtype="int64", count=len(tails))
    runs, starts = codes, np.arange(len(codes))
    buckets, owners = [sums[runs] % BUCKETS], [owner]
    for length in range(2, LONGEST_RUN + 1):
        inside = starts + length - 1 < len(codes)
        inside[inside] = owner[starts[inside]] == owner[starts[inside] + length - 1]
        runs, starts = runs[inside], starts[inside]
        pairs = pa.array(runs * max(1, len(tails)) + codes[starts + length - 1]).dictionary_encode()
        shorter, word = np.divmod(pairs.dictionary.to_numpy(), max(1, len(tails)))
        sums = np.fromiter(map(zlib.crc32, tails[word], sums[shorter].tolist()), dtype="int64",
                           count=len(word))
        runs = pairs.indices.to_numpy().astype("int64")
        buckets.append(sums[runs] % BUCKETS)
        owners.append(owner[starts])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(buckets), np.concatenate(owners)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket.

    Each task sends one row per bucket at most, and the driver gets ``BUCKETS`` rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype="int64")
        for batch in batches:
            for block in _blocks(batch.column("text")):
                total += np.bincount(features(block)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()),
                                          "n": pa.array(total[used])})

    rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")
    )
    counts = np.zeros(BUCKETS, dtype="int64")
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which each bucket favours the target, with add-one smoothing."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t)))
        for a, b in zip(source, target, strict=True)
    ], dtype="int64")


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` per document; without words all three are 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in _blocks(batch.column("text")):
                words, buckets, owners = features(block)
                n = len(block)
                # Sums stay far below 2**53, so adding them as doubles is exact.
                weight = np.bincount(owners, weights=gains[buckets], minlength=n).astype("int64")
                found.append((words, np.bincount(owners, minlength=n), weight))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long"
    )


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``doc_id`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                    .cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(chance)))


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank`` to the drawn rows: a range sort, numbered per task, so no task holds all rows."""
    order = [F.col("n_words") < min_words, F.col("score").desc(), F.col("doc_id")]
    tasks = max(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    number = F.monotonically_increasing_id()
    stored = materialize(
        scored.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .withColumn("task", F.shiftright(number, 33)).withColumn("place", number),
        "ranked-documents",
    )
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks_seen = stored.groupBy("task").agg(
        F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"),
        F.count_if(F.col("n_words") >= min_words).alias("eligible"),
    )
    # One row per task.
    offsets = tasks_seen.select(
        "task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.floor(F.sum("eligible").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    rank = F.col("place") + F.col("shift") + 1
    return stored.join(F.broadcast(offsets), "task").select(
        *scored.columns, F.when(rank <= F.col("drawn"), rank).alias("rank")
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Per document: ``doc_id, n_words, n_features, weight, score, rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn; ``rank`` numbers them by score, ties by ``doc_id``, and is NULL for the others.
    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored.  A NULL text counts as empty, a NULL id has the noise of an empty one,
    repeated rows have equal scores and ranks of their own.  An empty target or an
    empty table is allowed.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    # A range sort reads its input twice, so the weights are stored first.
    weights = materialize(document_weights(docs, gains), "document-weights")
    scored = weights.withColumn("score", F.col("weight") + gumbel_noise(seed))
    return _ranked(scored, percent, min_words)


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs``, columns unchanged; ids must be unique and not NULL."""
    drawn = resample(docs, target, **options).where("rank IS NOT NULL").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
