"""Similarity join of documents on word shingles with PartEnum signatures.

Two documents link if the Jaccard similarity of their shingle sets is at least
0.8, that is if at most a ninth of the summed set sizes differs.  Sizes are cut
into bands.  For a band, the shingle domain is cut into more partitions than
shingles can differ, so two similar sets agree in a whole partition, and the
hash of a partition's content is a signature they share.  There are some more
partitions than needed, so similar sets share several signatures, and sets that
share fewer with all others together are no candidates.  A set near the end
of its band signs for the next one too.  (This is the scheme with one subset
per partition; it gives the fewest signatures.)  Empty partitions are signed
only by sets with so few others that agreement on those is not certain.

Documents with equal sets are one class.  Signatures are packed into binary
blocks, so moving them costs little more than their bytes.  Candidates are
checked against the exact sets.  Within a group that shares a signature,
members are first compared with the group's smallest and largest member; only
members that stay in different components are then compared pair by pair, with
a parity sketch that rules out most pairs before their sets are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize, small_batches
from shelflife.llm.components import connected_components
from shelflife.llm.shingles import Shingler, mix

_U = np.uint64
BAND_RATIO = 1.6
TEXTS_PER_BLOCK = 2000
BLOCK_BYTES = 64 << 20
PART_ROWS = 1000
TASK_ROWS = 20_000
PAIRS_HELD = 1 << 22
PAIRS_CHECKED = 1 << 20
FILTER_WORDS = 1 << 20
_SIGNATURE_BITS = 48


def _bands(largest: int) -> np.ndarray:
    """Largest set size of each band, up to two bands past ``largest``."""
    ends = [1]
    while len(ends) < 3 or ends[-3] < largest:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_RATIO)))
    return np.asarray(ends)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted distinct arrays have a Jaccard similarity of at least 0.8."""
    if 5 * min(len(a), len(b)) < 4 * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= 80 * (len(both) - common)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set number times 2 plus 1 for the next band, signature) of the non-empty sets.

    The third array holds, at the same numbers, how many of its signatures a set
    shares at least with any similar set that signs for the band.
    """
    sizes = np.asarray([len(s) for s in sets], dtype="int64")
    ends = _bands(int(sizes.max(initial=1)))
    own = np.searchsorted(ends, sizes)
    owners, found = [], []
    least = np.ones(2 * len(sets), dtype="int64")
    for step in (0, 1):
        band = own + step
        # The next band is signed only by sets that can have a partner in it.
        chosen = np.flatnonzero((sizes > 0) & ((step == 0) | (5 * sizes // 4 > ends[own])))
        if not len(chosen):
            continue
        size, end = sizes[chosen], ends[band[chosen]]
        parts = 3 * end // 10 + 1
        first = np.concatenate([[0], np.cumsum(parts)])
        shingles = np.concatenate([sets[k] for k in chosen])
        of = np.repeat(np.arange(len(chosen)), size)
        spread = mix(shingles + band[chosen].astype(np.uint64)[of] * _U(0x632BE59BD9B4E019))
        part = ((spread >> _U(32)) * parts.astype(np.uint64)[of]) >> _U(32)
        at = first[of] + part.astype("int64")
        content = np.zeros(first[-1], dtype=np.uint64)
        np.add.at(content, at, mix(spread))
        filled = np.zeros(first[-1], dtype=bool)
        filled[at] = True
        # As many shingles as this set and a partner within the band can differ in.
        differ = (size + np.minimum(5 * size // 4, end)) // 9
        certain = np.add.reduceat(filled, first[:-1], dtype="int64") - differ
        sure = certain > 0
        least[2 * chosen + step] = np.maximum(certain, 1)
        signer = np.repeat(np.arange(len(chosen)), parts)
        number = np.arange(first[-1]) - first[signer]
        place = (band[chosen][signer] << 40) + number
        signed = filled | ~sure[signer]
        owners.append(2 * chosen[signer[signed]] + step)
        found.append(mix(content[signed] ^ mix(place[signed].astype(np.uint64))))
    if not owners:
        return np.empty(0, dtype="int64"), np.empty(0, dtype=np.uint64), least
    return np.concatenate(owners), np.concatenate(found), least


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Per bit, whether an odd number of shingles falls on it: differing bits need differing sets.

    The number of bits is a power of two of at least four per shingle, so the
    halves of a longer sketch can be combined to the sketch of half its length.
    """
    size = max(8, 1 << (4 * len(shingles) - 1).bit_length())
    bits = np.bincount((mix(shingles) % _U(size)).astype("int64"), minlength=size) & 1
    return np.packbits(bits.astype(bool)).tobytes()


def within_reach(i: np.ndarray, j: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Which of the pairs ``i, j`` may be similar, by their set sizes and sketches."""
    widths = np.asarray([len(s) for s in sketches])
    near = 5 * np.minimum(sizes[i], sizes[j]) >= 4 * np.maximum(sizes[i], sizes[j])
    width = np.minimum(widths[i], widths[j])
    for w in np.unique(width[near]):
        pairs = np.flatnonzero(near & (width == w))
        used, at = np.unique(np.concatenate([i[pairs], j[pairs]]), return_inverse=True)
        folded = np.stack([
            np.bitwise_xor.reduce(np.frombuffer(s, dtype=np.uint8).reshape(-1, w), axis=0)
            for s in sketches[used]
        ])
        x, y = at[: len(pairs)], at[len(pairs) :]
        step = max(1, PAIRS_HELD // int(w))
        for k in range(0, len(pairs), step):
            some = pairs[k : k + step]
            apart = np.bitwise_count(folded[x[k : k + step]] ^ folded[y[k : k + step]]).sum(
                axis=1, dtype="int64")
            near[some] = 9 * apart <= sizes[i[some]] + sizes[j[some]]
    return near


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty one."""
    if not len(shingles):
        return 0
    return int(mix(np.asarray([mix(shingles + _U(1)).sum(dtype=np.uint64)]))[0].astype("int64"))


def _row_key() -> Column:
    """Tells rows apart where ids are NULL or repeated; only equal rows have equal keys."""
    return F.xxhash64("doc_id", "text")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, row_key, class, n_shingles`` per document; equal sets have equal classes."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in small_batches(batches, TEXTS_PER_BLOCK):
            found = [(_set_key(s), len(s)) for s in shingler.sets(batch["text"])]
            keys, sizes = zip(*found, strict=True) if found else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                "row_key": batch["row_key"],
                                "class": np.asarray(keys, dtype="int64"),
                                "n_shingles": np.asarray(sizes, dtype="int64")})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), _row_key().alias("row_key"),
                       "text").mapInPandas(
        measure, f"doc_id {kind}, text_key long, row_key long, class long, n_shingles long"
    )


def _shared_signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """``signature, class, least, next_band`` of all signatures that several classes have."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        seen: set[int] = set()
        for batch in small_batches(batches, TEXTS_PER_BLOCK):
            for start in range(0, len(batch), TEXTS_PER_BLOCK):
                sets = {}
                for s in shingler.sets(batch["text"][start : start + TEXTS_PER_BLOCK]):
                    key = _set_key(s)
                    if key and key not in seen:
                        sets[key] = s
                seen = set(sets) if len(seen) > 1_000_000 else seen | set(sets)
                owner, found, least = signatures(list(sets.values()))
                bucket = (found >> _U(_SIGNATURE_BITS)).astype("int64") * buckets >> 16
                order = np.argsort(bucket, kind="stable")
                owner, found = owner[order].astype("<u2"), found[order]
                low = found.astype("<u8").view("<u2").reshape(-1, 4)[:, :3]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                keys = np.asarray(list(sets), dtype="int64")
                rows = []
                for k in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[k], cuts[k + 1]
                    used, at = np.unique(owner[a:b], return_inverse=True)
                    rows.append((int(k), low[a:b].tobytes(), at.astype("<u2").tobytes(),
                                 keys[used >> 1].tobytes(),
                                 (2 * least[used] + (used & 1)).astype("<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "signatures", "owners", "classes",
                                                  "least"])

    def meet(blocks: pd.DataFrame) -> pd.DataFrame:
        found, classes, least = [], [], []
        for signed, owners, keys, needs in zip(blocks["signatures"], blocks["owners"],
                                               blocks["classes"], blocks["least"], strict=True):
            part = np.frombuffer(signed, dtype="<u2").reshape(-1, 3).astype("int64")
            at = np.frombuffer(owners, dtype="<u2")
            found.append(part[:, 0] | (part[:, 1] << 16) | (part[:, 2] << 32))
            classes.append(np.frombuffer(keys, dtype="int64")[at])
            least.append(np.frombuffer(needs, dtype="<u4")[at])
        table = pd.DataFrame({"signature": np.concatenate(found), "class": np.concatenate(classes),
                              "least": np.concatenate(least).astype("int64")})
        table = table[table.duplicated("signature", keep=False)]
        table = table.drop_duplicates(["signature", "class"])
        table = table[table.duplicated("signature", keep=False)]
        bucket = int(blocks["bucket"].iloc[0])
        return table.assign(signature=table["signature"] | (bucket << _SIGNATURE_BITS),
                            next_band=table["least"] % 2 == 1, least=table["least"] // 2)

    return (
        docs.select("text")
        .mapInPandas(sign, "bucket int, signatures binary, owners binary, classes binary, "
                           "least binary")
        .groupBy("bucket")
        .applyInPandas(meet, "signature long, class long, least long, next_band boolean")
    )


def _distinct_groups(groups: DataFrame, low: Column, high: Column) -> DataFrame:
    """``signature, low, high`` of one signature for each distinct group of members."""
    return (
        groups.groupBy("signature")
        .agg(low, high, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("who"))
        .groupBy("n", "who", "low", "high").agg(F.min("signature").alias("signature"))
        .select("signature", "low", "high")
    )


def _candidate_groups(shared: DataFrame) -> DataFrame:
    """``signature, class, low, high`` of the classes that share enough signatures to have a partner.

    ``low`` and ``high`` are the smallest and largest class of the group.
    """
    enough = (
        shared.groupBy("class", "next_band")
        .agg(F.count(F.lit(1)).alias("n"), F.max("least").alias("least"))
        .where("n >= least").select("class", "next_band")
    )
    kept = materialize(
        shared.join(materialize(enough, "promising"), ["class", "next_band"])
        .select("signature", "class"),
        "promising-signatures",
    )
    ends = _distinct_groups(kept, F.min("class").alias("low"), F.max("class").alias("high"))
    return kept.join(materialize(ends.where("low <> high"), "group-ends"), "signature")


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose hash ``key`` is among the ``wanted`` ones, and few others.

    A bit map of bounded size goes to every task, so that a join that follows moves
    few texts that it does not need.
    """
    words = min(FILTER_WORDS, 1 + wanted.count() // 4)
    place = F.pmod(key, F.lit(64 * words))
    bits = (
        wanted.select(place.alias("__place"))
        .groupBy(F.shiftright("__place", 6).alias("__word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(__place % 64)))").alias("__bits"))
    )
    return (
        rows.withColumn("__place", place).withColumn("__word", F.shiftright("__place", 6))
        .join(F.broadcast(bits), "__word").where("getbit(__bits, int(__place % 64)) = 1")
        .select(*rows.columns)
    )


def _exact_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``class, n_shingles, sketch, text`` of the wanted ``class, text_key`` rows.

    The text is kept as it is smaller than its shingles.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in small_batches(batches, TEXTS_PER_BLOCK):
            for start in range(0, len(batch), TEXTS_PER_BLOCK):
                part = batch[start : start + TEXTS_PER_BLOCK]
                sets = list(shingler.sets(part["text"]))
                yield pd.DataFrame({
                    "class": part["class"], "n_shingles": [len(s) for s in sets],
                    "sketch": [parity_sketch(s) for s in sets],
                    "text": part["text"],
                })

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    return (
        _likely(texts, "text_key", wanted).join(wanted, "text_key").dropDuplicates(["text_key"]).select("class", "text")
        .mapInPandas(collect, "class long, n_shingles long, sketch binary, text string")
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes that are similar."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in small_batches(batches, TEXTS_PER_BLOCK):
            for start in range(0, len(batch), TEXTS_PER_BLOCK):
                part = batch[start : start + TEXTS_PER_BLOCK]
                texts = dict(zip(part["a"], part["x"], strict=True))
                texts |= dict(zip(part["b"], part["y"], strict=True))
                sets = dict(zip(texts, shingler.sets(texts.values()), strict=True))
                good = [similar(sets[a], sets[b]) for a, b in zip(part["a"], part["b"], strict=True)]
                yield part.loc[good, ["a", "b"]]

    either = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = _likely(sets, "class", either)
    left = sets.select(F.col("class").alias("a"), F.col("text").alias("x"))
    right = sets.select(F.col("class").alias("b"), F.col("text").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInPandas(
        check, "a long, b long"
    )


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that their sketches do not rule out, so that fewer texts are fetched."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, TEXTS_PER_BLOCK):
            n = len(batch)
            close = within_reach(np.arange(n), n + np.arange(n),
                                 np.concatenate([batch["n"], batch["m"]]),
                                 np.concatenate([batch["x"], batch["y"]]))
            yield batch.loc[close, ["a", "b"]]

    left = sets.select(F.col("class").alias("a"), F.col("n_shingles").alias("n"),
                       F.col("sketch").alias("x"))
    right = sets.select(F.col("class").alias("b"), F.col("n_shingles").alias("m"),
                        F.col("sketch").alias("y"))
    return materialize(
        pairs.join(left, "a").join(right, "b").mapInPandas(check, "a long, b long"), "plausible"
    )


def _open_groups(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The groups whose members are not all in one component yet, with each one's component."""
    parts = materialize(connected_components(links), "components")
    placed = materialize(
        shared.join(parts, F.col("class") == F.col("node"), "left")
        .select(*shared.columns, F.coalesce("component", "class").alias("component")),
        "groups",
    )
    mixed = materialize(
        _distinct_groups(placed.drop("low", "high"), F.min("component").alias("low"),
                         F.max("component").alias("high"))
        .where("low <> high").select("signature"),
        "open-groups",
    )
    return materialize(placed.join(mixed, "signature"), "groups")


def _remaining_pairs(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs across components within a group that their sketches do not rule out."""
    members = F.count(F.lit(1))
    sizes = materialize(
        groups.groupBy("signature").agg(
            F.ceil(members / PART_ROWS).cast("int").alias("parts"), members.alias("members")
        ),
        "group-sizes",
    )
    placed = (
        groups.select("signature", "class", "component")
        .join(sizes.drop("members"), "signature")
        .withColumn("part", F.pmod(F.xxhash64("class"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("group", F.xxhash64("signature", F.least("part", "other"),
                                        F.greatest("part", "other")))
        .join(sets.select("class", "n_shingles", "sketch"), "class")
    )
    # Every member is repeated once per part of its group.
    rows = sizes.agg(F.sum(F.col("members") * F.col("parts"))).first()[0] or 0
    tasks = max(1, math.ceil(rows / TASK_ROWS))

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        held = task.sort_values("group")
        classes, first, at = np.unique(held["class"], return_index=True, return_inverse=True)
        parts = held["component"].to_numpy()[first]
        group = held["group"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        sizes = held["n_shingles"].to_numpy()[first]
        sketches = held["sketch"].to_numpy()[first]
        waiting: list[np.ndarray] = []
        found: list[np.ndarray] = []

        def check() -> None:
            """Judge the pairs met so far and keep only the promising ones."""
            pairs = np.unique(np.concatenate(waiting))
            waiting.clear()
            for k in range(0, len(pairs), PAIRS_CHECKED):
                some = pairs[k : k + PAIRS_CHECKED]
                found.append(some[within_reach(*np.divmod(some, len(classes)), sizes, sketches)])

        for start, end in zip(cuts, cuts[1:], strict=False):
            members = np.sort(at[start:end])
            i, j = np.nonzero(np.triu(parts[members][:, None] != parts[members][None, :]))
            waiting.append(members[i] * len(classes) + members[j])
            if sum(map(len, waiting)) > PAIRS_CHECKED:
                check()
        if waiting:
            check()
        i, j = np.divmod(np.unique(np.concatenate(found)) if found else np.empty(0, "int64"), len(classes))
        return pd.DataFrame({"a": classes[i], "b": classes[j]})

    return (
        placed.select("group", "class", "component", "n_shingles", "sketch",
                      F.pmod("group", F.lit(tasks)).alias("task"))
        .groupBy("task").applyInPandas(compare, "a long, b long").distinct()
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, n_shingles, component_id, row_key, kept_key``.

    ``kept_key`` is the ``row_key`` of the document that stands for its component.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    document's own included.  A NULL or empty text links with nothing and keeps
    its own id; repeated rows are linked with each other; rows with a NULL id
    take part and get the smallest id of their component, if it has one.
    """
    measured = materialize(shingle_sets(docs), "shingle-sets")
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = min(1 << 15, max(1, math.ceil(total * 8 / BLOCK_BYTES * 2)))
    shared = materialize(_shared_signatures(docs, buckets), "shared-signatures")
    shared = materialize(_candidate_groups(shared), "candidate-groups")
    texts = measured.groupBy("class").agg(F.min("text_key").alias("text_key"))
    wanted = texts.join(shared.select("class").distinct(), "class")
    sets = materialize(_exact_sets(docs, materialize(wanted, "candidates")), "candidate-sets")

    nearest = shared.groupBy("class").agg(F.min("low").alias("b")).select(
        F.col("class").alias("a"), "b"
    )
    links = materialize(_verified(_plausible(nearest.where("a <> b"), sets), sets), "links")
    groups = _open_groups(shared, links)
    ends = groups.select("class", F.explode(F.array("low", "high")).alias("b")).where("class <> b")
    ends = ends.select(F.col("class").alias("a"), "b").distinct()
    links = links.union(materialize(_verified(_plausible(ends, sets), sets), "links"))
    groups = _open_groups(groups.drop("component"), links)
    remaining = materialize(_remaining_pairs(groups, sets), "remaining")
    links = links.union(materialize(_verified(remaining, sets), "links"))

    reached = materialize(connected_components(links), "components")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    firsts = measured.where("n_shingles > 0").groupBy("class").agg(first)
    placed = materialize(
        firsts.join(reached, F.col("class") == F.col("node"), "left")
        .select("class", "first", F.coalesce("component", "class").alias("component")),
        "classes",
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("first"))
    of_class = materialize(
        placed.drop("first").join(smallest, "component")
        .select("class", F.col("first.doc_id").alias("component_id"),
                F.col("first.row_key").alias("kept_key")),
        "class-components",
    )
    columns = ["doc_id", "n_shingles", "component_id", "row_key", "kept_key"]
    linked = measured.where("n_shingles > 0").join(of_class, "class").select(*columns)
    alone = measured.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "row_key",
        F.col("row_key").alias("kept_key"),
    )
    return linked.union(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of equal rows one stays; documents without words all stay unless they are equal rows.
    """
    kept = similar_documents(docs).where("row_key = kept_key").select(
        F.col("row_key").alias("__row")).distinct()
    return (
        docs.withColumn("__row", _row_key()).join(materialize(kept, "kept"), "__row", "left_semi")
        .dropDuplicates(["__row"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    )
