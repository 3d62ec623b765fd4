"""Pack tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first.  For each piece,
the open sequences that can take it under every capacity are scored by the
weighted norm of what would be left (or by the weighted dot product of demand
and residual), and the best one gets it.

Documents are tokenized where they lie and only piece lengths are shuffled.
The pieces are dealt evenly into groups of bounded size that are packed
independently; a group wastes at most about one sequence.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize, small_batches

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 25_000

# Where white space meets a space, cutting the text there could change its tokens.  The two
# control characters mark words that have no space before them.
_UNSAFE = re.compile(r"\s \s|\s $")
_FIRST, _AFTER_NEWLINE = "\x01", "\x00"
_INK = r"[^\s\x{0b}\x{85}\pZ]"
_BLOCK_CHARACTERS = 2 << 20
_WORDS_AT_ONCE = 1000


def _ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class CachedTokenizer:
    """Token ids of whole texts, encoding each distinct word of a block of texts once.

    A byte-level BPE tokenizer never joins a character with a following space, nor with a
    single newline between two words, so a text's ids are those of its words, each with the
    space or newline before it.  Texts with longer runs of white space around spaces, or with
    a special token of the tokenizer, are encoded in one piece.

    Between blocks at most ``max_words`` words are remembered.  When there are more, the half
    that the most blocks had stays: most distinct words are rare and not worth the memory.
    """

    def __init__(self, path: str, max_words: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = [_FIRST, _AFTER_NEWLINE, *special]
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # Byte-level vocabularies write a space and a newline as these letters.
        self._opens_word[[k for t, k in vocabulary.items() if t[0] in "\u0120\u010a"]] = True
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, dtype="<u4")
        self._sizes = np.empty(0, dtype="int64")
        self._blocks = np.empty(0, dtype="int64")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(e.ids, dtype="<u4") for e in found]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        plain = pc.match_substring_regex(words, f"^[ \n]{_INK}+$")
        many = words.filter(plain).to_pylist()
        # Each plain word starts with a token that no other part of it can have.
        joined = ["".join(many[k : k + _WORDS_AT_ONCE]) for k in range(0, len(many), _WORDS_AT_ONCE)]
        single = self._encode(words.filter(pc.invert(plain)).to_pylist())
        ids = np.concatenate([np.empty(0, dtype="<u4"), *self._encode(joined)])
        starts = np.flatnonzero(self._opens_word[ids])
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(pc.invert(plain))]))
        sizes = np.concatenate([
            np.diff(starts, append=len(ids)), np.asarray([len(s) for s in single], dtype="int64")
        ])
        ids = np.concatenate([ids, *single])
        return _ranges(ids, (np.cumsum(sizes) - sizes)[order], sizes[order]), sizes[order]

    def _learn(self, words: pa.Array) -> None:
        """Add new words, marked as a block has them."""
        rest = pc.utf8_slice_codeunits(words, 1)
        spaced, broken = (
            pc.binary_join_element_wise(pa.scalar(c, words.type), w, pa.scalar("", words.type))
            for c, w in ((" ", words), ("\n", rest))
        )
        plain = pc.if_else(pc.starts_with(words, _FIRST), rest,
                           pc.if_else(pc.starts_with(words, _AFTER_NEWLINE), broken, spaced))
        ids, sizes = self._encode_words(plain)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate([self._ids, ids])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._blocks = np.concatenate([self._blocks, np.zeros(len(words), dtype="int64")])

    def _forget(self) -> None:
        """Keep the half of the words that recur most."""
        kept = np.sort(np.argsort(-self._blocks, kind="stable")[: self._max_words // 2])
        starts = np.cumsum(self._sizes) - self._sizes
        self._ids = _ranges(self._ids, starts[kept], self._sizes[kept])
        self._words = self._words.take(pa.array(kept))
        self._sizes, self._blocks = self._sizes[kept], self._blocks[kept] // 2

    def _block(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that may be cut at spaces."""
        kind = pa.large_string()
        marked = pc.binary_join_element_wise(
            pa.scalar(_FIRST, kind), pa.array(texts, kind), pa.scalar("", kind)
        )
        marked = pc.replace_substring_regex(
            marked, f"({_INK})\n({_INK})", f"\\1 {_AFTER_NEWLINE}\\2"
        )
        lists = pc.split_pattern(marked, " ")
        coded = pc.list_flatten(lists).dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self._words)
        place = known.fill_null(0).to_numpy().astype("int64")
        new = known.is_null()
        place[np.flatnonzero(new)] = len(self._words) + np.arange(known.null_count)
        self._learn(coded.dictionary.filter(new))
        self._blocks[place] += 1
        at = place[coded.indices.to_numpy()]
        sizes = self._sizes[at]
        data = _ranges(self._ids, (np.cumsum(self._sizes) - self._sizes)[at], sizes).tobytes()
        cuts = 4 * np.concatenate([[0], np.cumsum(sizes)])[lists.offsets.to_numpy()]
        if len(self._words) > self._max_words:
            self._forget()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text, in order."""
        block: list[str] = []
        held = 0
        for text in texts:
            whole = any(t in text for t in self._whole) or _UNSAFE.search(text)
            if whole or held >= _BLOCK_CHARACTERS:
                yield from self._block(block) if block else ()
                block, held = [], 0
            if whole:
                yield self._encode([text])[0].tobytes()
            else:
                block.append(text)
                held += len(text)
        yield from self._block(block) if block else ()


def _tokenizer(path: str) -> CachedTokenizer:
    """The process's tokenizer for ``path``, with the words that earlier tasks learnt.

    It is kept with an imported module, as code shipped with a task has no lasting variables.
    """
    import tokenizers

    held = vars(tokenizers).setdefault("__tokenizers_by_path__", {})
    if path not in held:
        held[path] = CachedTokenizer(path)
    return held[path]


def piece_rows(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of each piece; only the first may be shorter than the rest."""
    total = len(ids) // 4
    first = total % capacity or min(total, capacity)
    starts = [0, *range(first, total, capacity)]
    ends = [*starts[1:], total]
    return [
        (k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
        for k, (a, b) in enumerate(zip(starts, ends, strict=True))
    ]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every document, NULL text as empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer)
        end = np.asarray([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in small_batches(batches):
            rows = [
                (k, *piece)
                for k, ids in enumerate(encoder.ids(text or "" for text in batch["text"]))
                for piece in piece_rows(ids + end, capacity)
            ]
            at, piece, start, length, crc = np.asarray(rows, dtype="int64").reshape(-1, 5).T
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array[at], "piece": piece.astype("int32"),
                "start": start, "length": length, "ids_crc32": crc,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(
    lengths: np.ndarray,
    capacities: tuple[float, float, float],
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, longest pieces first.

    ``capacities`` are tokens, documents and attention cost.  ``rule`` is
    ``norm`` (smallest weighted norm of the residual) or ``dot`` (smallest
    weighted dot product of demand and residual, the tightest sequence along
    the piece's own demand).  Ties go to the sequence opened first.  A piece
    that exceeds a capacity on its own gets a sequence to itself.
    """
    cap, w = np.asarray(capacities, float), np.asarray(weights, float)
    bins = np.zeros(len(lengths), dtype="int64")
    offsets = np.zeros(len(lengths), dtype="int64")
    names = np.empty(0, dtype="int64")
    left = np.empty((0, 3))
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1 if len(order) else []):
        if not len(same):
            continue
        size = int(lengths[same[0]])
        need = np.array([size, 1.0, float(size) * size]) / cap
        # The best sequence stays the best after it takes a piece, so each is filled in turn.
        room = np.floor((left / need).min(axis=1) + 1e-9).astype("int64")
        after = left - need
        score = (after * after) @ w if rule == "norm" else left @ (w * need)
        fits = np.flatnonzero(room > 0)
        fits = fits[np.argsort(score[fits], kind="stable")]
        fits = fits[: np.searchsorted(np.cumsum(room[fits]), len(same)) + 1]
        each = max(1, int(1 / need.max() + 1e-9))
        fresh = max(0, -(-(len(same) - int(room[fits].sum())) // each))
        taking = np.concatenate([fits, len(left) + np.arange(fresh)])
        left = np.concatenate([left, np.ones((fresh, 3))])
        names = np.concatenate([names, opened + np.arange(fresh)])
        opened += fresh
        take = np.concatenate([room[fits], np.full(fresh, each)])
        take[-1] -= take.sum() - len(same)
        at = np.repeat(taking, take)
        turn = np.arange(len(same)) - np.repeat(np.cumsum(take) - take, take)
        bins[same] = names[at]
        offsets[same] = np.rint((1 - left[at, 0]) * cap[0]).astype("int64") + turn * size
        left[taking] -= take[:, None] * need
        usable = left[:, 0] * cap[0] > 0.5
        left, names = left[usable], names[usable]
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_documents: int | None = None,
    max_attention: float | None = None,
    rule: str = "norm",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Without ``max_documents`` and ``max_attention`` only the tokens bind.  The
    pieces must be a stored table, as they are numbered to be dealt evenly.
    """
    capacities = (
        float(capacity), float(max_documents or capacity), float(max_attention or capacity**2)
    )
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(group["length"].to_numpy(), capacities, rule=rule)
        return group.drop(columns="__group").assign(
            sequence_id=bins * groups + int(group["__group"].iloc[0]), offset=offsets
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return (
        pieces.withColumn("__group", dealt)
        .groupBy("__group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, **options
) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence it is placed.

    Every row of ``docs`` is packed: NULL or empty text is a lone end-of-document
    token, repeated rows are packed each, NULL ids stay NULL.  An empty table
    gives no pieces.  ``tokenizer`` is the path of a byte-level BPE tokenizer file
    that executors can read.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer, capacity), "pieces")
    return pack_pieces(pieces, capacity, **options)
