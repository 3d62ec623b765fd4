"""Distinct word shingles of texts as arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS = 5
_BLOCK = 1 << 20
_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_RANDOM = np.random.default_rng(20).integers(1, 1 << 63, size=256 + WORDS + 1, dtype=np.uint64)
_DIGIT = np.zeros(256, dtype=np.int32)
_DIGIT[48:58] = 1
_BYTE, _PLACE, _NO_WORD = _RANDOM[:256], _RANDOM[256:-1] | _U(1), _RANDOM[-1]
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Holds the powers that word hashes need; make one per task.

    With ``fields`` all words with a digit count as one and the same word.
    """

    def __init__(self, fields: bool = False) -> None:
        self._fields = fields
        self._grow(_BLOCK + (1 << 16))

    def _grow(self, n: int) -> None:
        self._up = _powers(_BASE, n)
        self._down = _powers(pow(_BASE, -1, 1 << 64), n)

    def _words(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of every word of lower-cased ``data``."""
        if len(data) > len(self._up):
            self._grow(len(data))
        b = np.frombuffer(data, dtype=np.uint8)
        gap = np.concatenate([[True], _SPACE[b], [True]])
        starts = np.flatnonzero(gap[:-1] & ~gap[1:])
        ends = np.flatnonzero(~gap[:-1] & gap[1:])
        total = np.concatenate([[_U(0)], np.cumsum(_BYTE[b] * self._up[: len(b)], dtype=np.uint64)])
        words = mix((total[ends] - total[starts]) * self._down[starts])
        if self._fields:
            digits = np.concatenate([[0], np.cumsum(_DIGIT[b])])
            words[digits[ends] > digits[starts]] = _NO_WORD
        return words, starts

    def _block(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        words, starts = self._words(b" ".join(texts).translate(_LOWER))
        ends = np.cumsum([len(t) + 1 for t in texts])
        cuts = np.concatenate([[0], np.searchsorted(starts, ends)])
        padded = np.concatenate([words, np.full(WORDS - 1, _NO_WORD)])
        joined = np.zeros(len(words), dtype=np.uint64)
        for k, factor in enumerate(_PLACE):
            joined += padded[k : k + len(words)] * factor
        joined = mix(joined)
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a >= WORDS:
                yield np.unique(joined[a : b - WORDS + 1])
            elif b > a:
                own = np.concatenate([words[a:b], np.full(WORDS - (b - a), _NO_WORD)])
                yield mix((own * _PLACE).sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.empty(0, dtype=np.uint64)

    def sets(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text, in order.

        A text of fewer than five words has one shingle, its whole sequence; a
        text without words, or NULL, has none.
        """
        block: list[bytes] = []
        held = 0
        for text in texts:
            block.append((text or "").encode("utf-8", "replace"))
            held += len(block[-1])
            if held >= _BLOCK:
                yield from self._block(block)
                block, held = [], 0
        if block:
            yield from self._block(block)
