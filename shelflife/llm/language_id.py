"""Language identification by prediction by partial matching (PPM) over bytes.

Per language, a context tree holds how often each byte followed each context of
up to ``max_order`` bytes.  The next byte is coded from the longest context the
language has seen; if the byte is new there, an escape (method C: as likely as
the context has distinct successors) is paid and the next shorter context is
tried, down to a uniform byte.  With the counts frozen, every (context, byte)
has a fixed price, so a text's exact code length is a sum of table lookups, and
the language that codes it shortest is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.workers import ship_package_code

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2000
MAX_LANGUAGES = 1000
MAX_ORDER = 3
#: A text that costs this many bits per byte is coded no better than by no model at all.
UNKNOWN_BITS = 8.0
_EMPTY = np.uint32(0xFFFFFFFF)  # no UTF-8 text holds these bytes
_BLOCK = 1 << 20


def _grams(text: bytes, carried: bytes = b" " * MAX_ORDER) -> np.ndarray:
    """For each byte of ``text``: itself and the three bytes before it, packed in 32 bits."""
    b = np.frombuffer(carried + text, dtype=np.uint8).astype(np.uint32)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


class _Table:
    """Fixed 32-bit keys to rows of values, looked up for whole arrays by linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._shift = np.uint32(32 - max(4, int(2 * len(keys)).bit_length()))
        slots = self._slot(keys).astype(np.int64)
        order = np.argsort(slots, kind="stable")
        steps = np.arange(len(keys))
        at = np.maximum.accumulate(slots[order] - steps) + steps if len(keys) else slots
        size = (1 << (32 - int(self._shift))) + len(keys) + 1
        self._keys = np.full(size, _EMPTY, dtype=np.uint32)
        self._values = np.zeros((size, values.shape[1]), dtype=np.float32)
        self._keys[at], self._values[at] = keys[order], values[order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435761)) >> self._shift

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the keys (0 for absent ones) and the places of the absent ones."""
        at = self._slot(keys)
        unsure = np.flatnonzero(self._keys[at] != keys)
        while len(unsure):
            unsure = unsure[self._keys[at[unsure]] != _EMPTY]
            at[unsure] += np.uint32(1)
            unsure = unsure[self._keys[at[unsure]] != keys[unsure]]
        return self._values[at], np.flatnonzero(self._keys[at] != keys)


class ContextTrees:
    """Frozen context trees of several languages: code lengths in bits."""

    def __init__(self, languages: list[str], grams: np.ndarray, counts: np.ndarray):
        """``counts[i, l]`` is how often language ``l`` has the packed gram ``grams[i]``."""
        self.languages = languages
        self._bytes: list[_Table] = []  # by context length: (context, byte) to its price
        self._escapes: list[_Table] = []  # by context length: context to its escape's price
        for order in range(MAX_ORDER + 1):
            kept = (grams & np.uint32((1 << 8 * (order + 1)) - 1)).astype(np.uint32)
            keys, at = np.unique(kept, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, at, counts)
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            total = np.zeros((len(contexts), len(languages)))
            np.add.at(total, of, seen)
            distinct = np.zeros_like(total)
            np.add.at(distinct, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + distinct) / distinct), 0.0)
                price = np.log2((total + distinct)[of] / seen)
            shorter = self._price(order - 1, keys & np.uint32((1 << 8 * order) - 1))
            price = np.where(seen > 0, price, escape[of] + shorter)
            self._bytes.append(_Table(keys, price))
            self._escapes.append(_Table(contexts, escape))

    def _price(self, order: int, grams: np.ndarray) -> np.ndarray:
        """Price in bits of each gram's last byte after the ``order`` bytes before it."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8.0, dtype=np.float32)
        price, absent = self._bytes[order].find(grams)
        if len(absent):
            rare = grams[absent]
            escape, _ = self._escapes[order].find(rare >> np.uint32(8))
            price[absent] = escape + self._price(order - 1, rare & np.uint32((1 << 8 * order) - 1))
        return price

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text, long texts in blocks."""
        bits = np.zeros((len(texts), len(self.languages)))
        block, owners, held = [], [], 0

        def settle() -> None:
            nonlocal held
            if block:
                starts = np.cumsum([0] + [len(g) for g in block[:-1]])
                price = self._price(MAX_ORDER, np.concatenate(block))
                np.add.at(bits, owners, np.add.reduceat(price, starts, axis=0, dtype=np.float64))
            block.clear(), owners.clear()
            held = 0

        for k, text in enumerate(texts):
            for at in range(0, len(text), _BLOCK):
                carried = text[at - MAX_ORDER : at] if at else b" " * MAX_ORDER
                block.append(_grams(text[at : at + _BLOCK], carried))
                owners.append(k)
                held += len(block[-1])
                if held >= _BLOCK:
                    settle()
        settle()
        return bits


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees:
    """Context trees from ``text, lang, doc_id``; rows with a NULL text or lang are left out.

    About ``per_language`` whole documents of each language are learnt from,
    chosen by a hash of ``doc_id``; of more than ``MAX_LANGUAGES`` languages the
    most frequent are learnt; the byte counts are gathered by the tasks.
    """
    ship_package_code()
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = known.join(F.broadcast(sizes), "lang").where(chance * F.col("count") < per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [_grams(t.encode("utf-8", "replace")) for t in texts if t]
                if found:
                    grams, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype("int64"), "n": n})

    rows = (
        sample.select("lang", "text")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    grams, at = np.unique(rows["gram"].to_numpy(dtype="int64"), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[at, [languages.index(x) for x in rows["lang"]]] = rows["n"]
    return ContextTrees(languages, grams.astype(np.uint32), counts)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to ``docs``.

    ``score`` is the posterior of the predicted language under equal priors.
    A NULL text, or one without a letter, gets ``und``, 0 and NULL, and so does
    every text when no language was learnt.  Ties go to the first language in
    code-point order.  Input columns with these names are replaced.
    """
    ship_package_code()
    added = ["lang_pred", "score", "bits_per_byte"]
    kept = [c for c in docs.columns if c not in added]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [bool(trees.languages) and _has_letter(t) for t in batch["text"]]
            texts = [t.encode("utf-8", "replace") for t in batch["text"][known]]
            langs = np.full(len(batch), UNDETERMINED, dtype=object)
            scores, bits = np.zeros(len(batch)), np.full(len(batch), np.nan)
            if texts:
                lengths = trees.code_lengths(texts)
                best = lengths.argmin(axis=1)
                least = lengths.min(axis=1)
                langs[known] = np.asarray(trees.languages, dtype=object)[best]
                scores[known] = 1 / np.exp2(least[:, None] - lengths).sum(axis=1)
                bits[known] = least / [len(t) for t in texts]
            yield batch.assign(lang_pred=langs, score=scores, bits_per_byte=bits)

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInPandas(
        label, f"{schema}, lang_pred string, score double, bits_per_byte double"
    )


def keep_known_languages(docs: DataFrame, max_bits: float = UNKNOWN_BITS) -> DataFrame:
    """Documents in a learnt language, with that language as ``lang``.

    The languages are learnt from the documents' own labels.  A document is
    rejected if it has no letter, or if even the best language codes it no
    better than plain bytes.  With no labels at all, every document is kept.
    All other columns are returned as they are.
    """
    trees = train(docs)
    if not trees.languages:
        return docs
    # Under names of their own, no column is taken for a prediction.
    held = {c: c if c == "text" else f"column_{k}" for k, c in enumerate(docs.columns)}
    judged = predict(docs.toDF(*held.values()), trees).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") < max_bits)
    )
    return judged.select(*[
        F.col("lang_pred" if c == "lang" else name).alias(c) for c, name in held.items()
    ])
