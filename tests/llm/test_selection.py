"""Quality rules, resampling and vector codes against plain re-implementations on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from shelflife.llm import quality_rules, resampling, vector_codes

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
# Invented texts: prose, repeated passages, symbols, odd white space and letters beyond ASCII.
VOCABULARY = "the of der un Ärger naïve the, a|b $5 #tag x y 😀 word zwölf más Z".split(" ")


def invented_texts(n: int) -> list[str | None]:
    rng = random.Random(8)
    made = [
        "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "\n", "\t", "  ", "\r\n"])
                for _ in range(rng.choice([0, 1, 2, 3, 5, 40, 80, 300])))
        for _ in range(n)
    ]
    return [*made, None, "", " ", "\n\n", "a b c a b c", "same line\nsame line\n\n\nsame line ",
            "y" * 300_000, "the word " * 20_000, made[5], made[5]]


def documents(spark, texts):
    """Rows with extra columns whose names the operators use for their own results."""
    return spark.createDataFrame(
        [(i, t, "clash", 1.5, i) for i, t in enumerate(texts)],
        "doc_id long, text string, words string, score double, n_words long",
    )


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_counting(spark):
    texts = invented_texts(60)
    got = quality_rules.judge(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = measured(texts[r.row.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert r.base_failed == failed
        assert r.kept == (not r.broken) and not (failed and r.kept)


def test_rules_keep_prose_and_refuse_junk(spark):
    rng = random.Random(9)
    content = ["".join(rng.choices("aeinrst", k=6)) for _ in range(400)]
    prose = " ".join(rng.choice(["the", "of", *rng.choices(content, k=4)]) for _ in range(300))
    lists = " | ".join(rng.sample(content, k=300))
    marked = " ".join(w + "###" for w in prose.split())
    rows = documents(spark, [prose, lists, marked, "buy now " * 100, prose[:100], None])
    kept = quality_rules.keep_good(rows)
    assert kept.columns == rows.columns
    assert [r.doc_id for r in kept.collect()] == [0]
    loose = quality_rules.judge(rows, rules=()).where("kept").collect()
    assert {r.row.doc_id for r in loose} == {0, 1, 2}
    assert quality_rules.keep_good(rows.limit(0)).count() == 0


def plain_features(text: str | None) -> list[int]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000
            for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("limit", [1 << 22, 50])
def test_resampling_matches_plain_counting(spark, monkeypatch, limit):
    monkeypatch.setattr(resampling, "_BLOCK_BYTES", limit)
    texts = invented_texts(120)
    wanted = [None, "", "the word of zwölf naïve", "a b the of der 5"]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    got = {r.doc_id: r for r in resampling.resample(documents(spark, texts), target).collect()}
    found = [plain_features(t) for t in texts]
    s, t = Counter(b for f in found for b in f), Counter(b for x in wanted for b in plain_features(x))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
             for b in range(10_000)]
    scores = {}
    for i, features in enumerate(found):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in features)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(features), weight, scores[i])
    # Twenty words have 20 + 19 + 18 features.
    eligible = sorted((i for i, f in enumerate(found) if len(f) >= 57), key=lambda i: (-scores[i], i))
    drawn = eligible[: 5 * len(eligible) // 100]
    assert drawn
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: k + 1 for k, i in enumerate(drawn)}


def test_drawn_documents_keep_their_columns(spark):
    rows = documents(spark, invented_texts(60))
    target = rows.select("text").limit(3)
    drawn = resampling.drawn_documents(rows, target, percent=10)
    assert drawn.columns == rows.columns and drawn.count() > 0
    assert resampling.resample(rows.limit(0), target).count() == 0
    assert resampling.resample(rows, target.limit(0)).count() == rows.count()
    nulls = spark.createDataFrame([(None, None)] * 3, "doc_id long, text string")
    assert {(r.n_features, r.rank) for r in resampling.resample(nulls, target).collect()} == {(0, None)}


def plain_codes(vectors: dict[int, list[float]]):
    """Codes, errors and codebooks by plain whole-number arithmetic."""
    whole = {i: [math.floor(Fraction(x) * 4096) for x in v] for i, v in sorted(vectors.items())}
    d = len(next(iter(whole.values()))) // 8
    cut = {i: [v[p * d : p * d + d] for p in range(8)] for i, v in whole.items()}
    books = [[v[p] for v in list(cut.values())[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k)
                   for k, e in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            held = {}
            for v in cut.values():
                held.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*held[k], strict=True)] if k in held else e
                        for k, e in enumerate(book)]
    final = {i: [nearest(v[p], books[p]) for p in range(8)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in final.items()}, digest


@pytest.mark.parametrize("size, spread", [(300, 1.0), (300, 9000.0), (9, 1.0)])
def test_vector_codes_match_plain_arithmetic(spark, size, spread):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((size, 16)) * spread).clip(-32000, 32000).tolist()
    vectors[3] = vectors[4]
    labels = [None if k == 0 else int(k) for k in rng.integers(0, 3, size)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [float("nan")] * 16, 1), (1003, [1.0] * 8, 1),
           (1004, [None] * 16, 1), (1005, [float("inf")] * 16, 1), (1006, [1.0] * 5, 1)]
    rows = [*zip(range(size), vectors, labels, strict=True), *odd]
    table = spark.createDataFrame(
        [(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, error string"
    )
    got = vector_codes.compress(table).collect()
    want, digest = plain_codes(dict(enumerate(vectors)))
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {digest}
    for r in got:
        assert r.label_error == sum(want[i][1] for i in want if labels[i] == labels[r.vec_id])
    assert vector_codes.compress(table.where("vec_id >= 1004")).count() == 0


def test_limbs_give_exact_products():
    rng = np.random.default_rng(7)
    a, b = rng.integers(-(1 << 29), 1 << 29, (50, 8)), rng.integers(-(1 << 29), 1 << 29, (9, 8))
    assert (vector_codes.exact_products(a, b) == a @ b.T).all()
