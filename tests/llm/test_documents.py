"""Document operators against plain re-implementations on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelflife.llm import (
    language_id,
    license_scan,
    line_dedup,
    mixing,
    packing,
    secret_scan,
    shingle_join,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, `key` int"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(3, 9))) for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, source="s"):
    """Rows with two extra columns whose names operators also use for their own results."""
    return spark.createDataFrame(
        [(i, t, "xx", source, "clash", 1) for i, t in enumerate(texts)], SCHEMA
    )


ODD = [None, "", " ", "\n\n", "one", "a b  c   d ", "x" * 5000, "same text", "same text"]


@pytest.mark.parametrize("apply", [
    shingle_join.similar_documents,
    shingle_join.keep_one_of_each,
    line_dedup.drop_recurring_lines,
    license_scan.find_licenses,
    secret_scan.find_secrets,
    mixing.mixed_sizes,
    mixing.mix_documents,
    language_id.keep_known_languages,
    lambda d: language_id.predict(d, language_id.train(d)),
    lambda d: toxicity.score(d, toxicity.train(d.selectExpr("text", "0 AS toxic"))),
    lambda d: packing.pack_documents(d, tokenizer()),
])
def test_empty_table_and_odd_rows(spark, apply):
    docs = documents(spark, ODD)
    assert apply(docs.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, None, None, None, None, None)] * 2, SCHEMA)
    assert apply(docs.union(nulls)).count() >= 0


@pytest.mark.parametrize("apply", [
    language_id.keep_known_languages,
    lambda d: line_dedup.drop_recurring_lines(d, count=None),
    shingle_join.keep_one_of_each,
    mixing.mix_documents,
])
def test_columns_with_clashing_names_are_returned_unchanged(spark, apply):
    names = ["dropped", "toxic", "score", "lang_pred", "bits_per_byte", "n_dropped", "component_id",
             "row_key", "kept_key", "text_key", "class", "node", "group", "template", "target", "taken",
             "copies", "source_size", "rank", "weight", "length", "piece", "words", "first", "kept"]
    docs = documents(spark, [prose(30, i) for i in range(6)] * 2)
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    rows = apply(docs)
    assert rows.columns == docs.columns
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows.collect() for n in names)


def test_short_prose_lines_stay_however_many(spark):
    def line(r):
        return " ".join(f"{'abcdefghij'[r.randrange(10)]}{'klmnopq'[k]}" for k in range(7))

    for n in (100, 5000):
        r = random.Random(n)
        texts = ["\n".join(line(r) for _ in range(4)) for _ in range(n)]
        rows = line_dedup.drop_recurring_lines(documents(spark, texts))
        assert rows.agg(F.sum("n_dropped")).first()[0] < 0.01 * 4 * n


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower()) if text else []
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_misses_of_one_group_are_not_paired(spark):
    base = [f"{w}{k}" for k, w in enumerate(WORDS[:300])]
    texts = []
    for n in range(60):
        copy = list(base)
        for k in range(4):
            copy[10 + 70 * k + n] = f"changed{n}"
        texts.append(" ".join(copy))
    docs = documents(spark, texts)
    sets = shingle_join._exact_sets(docs, docs.select(
        F.col("doc_id").alias("class"), F.xxhash64("text").alias("text_key")))
    groups = docs.select(F.lit(1).alias("signature"), F.col("doc_id").alias("class"),
                         F.col("doc_id").alias("component"))
    near = {(a, b) for a in range(60) for b in range(a) if a - b < 5}
    found = {(max(r), min(r)) for r in shingle_join._remaining_pairs(groups, sets).collect()}
    assert len(found - near) < 10


def test_only_texts_that_may_be_wanted_are_moved(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("hash"), "id")
    wanted = rows.where("id % 100 = 0").select("hash")
    likely = {r.id for r in shingle_join._likely(rows, "hash", wanted).collect()}
    assert likely >= set(range(0, 20_000, 100)) and len(likely) < 3000


def test_similar_documents_match_all_pairs(spark):
    texts = list(ODD)
    for seed in range(12):
        base = prose(RNG.choice([6, 20, 80, 400]), seed).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(RNG.randint(0, max(1, len(copy) // 40))):
                copy[RNG.randrange(len(copy))] = RNG.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    rows = shingle_join.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)
    }
    assert shingle_join.keep_one_of_each(documents(spark, texts)).count() == len(set(root))


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Read more about order {} in our weekly letter"
    own = [prose(40, 100 + i) for i in range(8)]
    copied = prose(30, 1) + "\n" + prose(30, 2)
    texts = [f"{t}\n{notice.format(i)}" for i, t in enumerate(own)] + [copied] * 9
    rows = line_dedup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(own + [copied] * 9))


def test_recurring_line_with_the_longest_word_goes(spark):
    notice = "Read more at https://shop.example/terms-and-conditions-of-our-weekly-letter today"
    own = [prose(40, 200 + i) for i in range(8)]
    rows = line_dedup.drop_recurring_lines(documents(spark, [f"{t}\n{notice}" for t in own]))
    assert {r.doc_id: r.text for r in rows.collect()} == dict(enumerate(own))


def test_copies_with_their_own_long_token_stay(spark):
    # The session ids are made up for the test.
    tokens = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(8)]
    short = [f"{prose(12, 300)} {t} {prose(12, 301)}\n{prose(9, 302)}" for t in tokens]
    words = ["".join(random.Random(i).choices("abcdef", k=40)) for i in range(8)]
    long = [f"{prose(60, 303)}\n{prose(20, 304)} {w} {prose(20, 305)}" for w in words]
    rows = line_dedup.drop_recurring_lines(documents(spark, short + long)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(short + long))


def test_passages_of_two_texts_go_and_many_copies_shield_none(spark):
    passage, notice = prose(30, 400), prose(15, 401)
    own = [prose(40, 410 + i) for i in range(8)]
    article = [prose(12, 420 + i) for i in range(8)]
    edited = []
    for i in range(40):
        lines = [line.split() for line in article]
        for k in range(3):
            lines[(i + k) % 8][5] = WORDS[i + k]
        edited.append("\n".join(map(" ".join, lines)))
    texts = [f"{t}\n{passage}" for t in own[:2]] + [f"{t}\n{notice}" for t in own[2:] + edited]
    rows = line_dedup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(own + edited))


def test_short_lines_with_names_go(spark):
    # The names are made up for the test.
    people = ["Alice", "Bob", "Carla", "Dirk", "Eve", "Frank"]
    topics = ["Sports", "News", "Travel", "Food", "Music", "Art"]
    own = [prose(40, 500 + i) for i in range(6)]
    texts = [f"Posted by {p} in {s}\n{t}" for p, s, t in zip(people, topics, own, strict=True)]
    rows = line_dedup.drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(own))


def test_tokens_and_placement_of_packed_pieces(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer())
    texts = [*ODD, "a\n \n b.", "it's  's ok?! ", "end<|endoftext|>of <|endoftext|> text", "Ġ Ġa ĠĠ. ...",
             "new\nline a\u00a0b \u2003c x\ty. 9, é! 😀. ?", prose(3000, 3), *[prose(12, i) for i in range(80)]]
    rows = packing.pack_documents(documents(spark, texts), tokenizer(), 512).toPandas()
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    lengths = [len(x) for x in ids]
    for r in rows.itertuples():
        held = ids[r.doc_id][r.start : r.start + r.length]
        assert len(held) == r.length and r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *held))
        assert r.length == 512 or r.piece == 0
    assert rows.groupby("doc_id")["length"].sum().to_dict() == dict(enumerate(lengths))
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= 512
    assert rows["sequence_id"].nunique() <= sum(lengths) / 512 + 2


def test_tokenizer_memory_does_not_grow_with_distinct_words():
    import tracemalloc

    # Made-up texts in which every word is new.
    texts = (" ".join(f"w{1000 * k + n:x}" for n in range(1000)) for k in range(500))
    encoder = packing.CachedTokenizer(tokenizer())
    tracemalloc.start()
    assert sum(1 for _ in encoder.ids(texts)) == 500
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 90 << 20


def test_frequent_words_are_encoded_once_among_many_rare_ones(monkeypatch):
    # Made-up texts: one word recurs, all others are new.
    texts = [" ".join(["a", *(f"w{9000 * k + n:x} often" for n in range(9000))]) for k in range(60)]
    encoder = packing.CachedTokenizer(tokenizer(), max_words=100_000)
    encode, asked = encoder._encode_words, []
    monkeypatch.setattr(encoder, "_encode_words", lambda words: asked.extend(map(str, words)) or encode(words))
    assert sum(1 for _ in encoder.ids(texts)) == 60
    assert asked.count(" often") == 1


def test_every_capacity_of_a_sequence_holds():
    lengths = pd.Series(random.Random(1).choices(range(1, 900), k=500)).to_numpy()
    for rule in ("norm", "dot"):
        bins, _ = packing.best_fit(lengths, (1000, 3, 820_000), rule=rule)
        held = pd.DataFrame({"bin": bins, "n": lengths, "cost": lengths**2}).groupby("bin")
        assert held["n"].sum().max() <= 1000 and held.size().max() <= 3
        assert held["cost"].sum().max() <= 820_000


def test_mix_reaches_targets_and_repeats(spark):
    texts = [prose(RNG.randint(1, 60), i) for i in range(300)]
    docs = documents(spark, texts[:200], "b").union(documents(spark, texts[200:], None))
    rows = mixing.mixed_sizes(docs).toPandas()
    total = rows["size"].sum()
    for source, held in rows.groupby("source", dropna=False):
        share = 5 / 7 if source == "b" else 2 / 7
        target = min(2 * held["size"].sum(), 1.5 * total * share)
        other = 2 * (total - held["size"].sum())
        target = min(2 * held["size"].sum(), max(target, 1.5 * total - other))
        assert held["target"].iloc[0] == pytest.approx(target)
        assert abs(held["taken"].sum() - target) < 0.05 * target
    assert (rows["taken"] <= 2 * rows["size"]).all()
    again = mixing.mixed_sizes(docs).toPandas()
    assert sorted(again["taken"]) == sorted(rows["taken"])
    assert mixing.mix_documents(docs).count() == rows["copies"].sum()


def test_secrets_by_owner(spark):
    # All credentials here are made up for the test.
    shared, own = "ghp_" + "Ab1" * 10, "ghp_" + "Zz9" * 10
    texts = [f'é Token: "abc123" {shared}', f"{shared} {own} secret=ab", "AKIA" + "Q7" * 8, None]
    docs = documents(spark, texts[:1], "x").union(documents(spark, texts[1:], "y"))
    found = {f.value: f for r in secret_scan.find_secrets(docs).collect() for f in r.findings}
    value = {t: found[hashlib.sha256(t.encode()).hexdigest()] for t in (shared, own, "abc123")}
    assert (value[shared].owners, value[shared].live) == (2, False)
    assert (value[own].owners, value[own].live) == (1, True)
    assert (value["abc123"].kind, value["abc123"].start, value["abc123"].end) == ("assign", 2, 16)
    assert len(found) == 4


def test_licences_within_longer_texts(spark):
    text = prose(50, 1) + "\nreleased under the mit licence\n\nReleased under\nthe MIT License!\n"
    rows = license_scan.find_licenses(documents(spark, [text, prose(50, 2), None])).orderBy("doc_id")
    assert [(r.license, r.dice) for r in rows.collect()] == [("MIT", 1.0), (None, 0.0), (None, 0.0)]


def test_licences_within_lines(spark):
    mit = next(t for name, t in license_scan.TEMPLATES if name == "MIT" and len(t) > 100)
    texts = ["Copyright 2024 Foo. All rights reserved.",
             f"{prose(30, 1)}. Released under the MIT License. {prose(30, 2)}",
             f"{prose(9, 3)} {mit} {prose(200, 4)} Licensed under CC BY 4.0. {prose(5, 5)}"]
    rows = license_scan.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.dice, r.n_passages, r.licenses) for r in rows] == [
        (1.0, 1, ["all-rights-reserved"]), (1.0, 1, ["MIT"]), (1.0, 2, ["CC-BY-4.0", "MIT"])]


def test_neighbouring_licences_are_told_apart(spark):
    names, notices = zip(*license_scan.TEMPLATES, strict=True)
    gpl2 = ("This program is free software; you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation; either "
            "version 2 of the License, or (at your option) any later version.")
    texts = [f"{prose(9, i)} {t} {prose(9, i + 1)}" for i, t in enumerate([*notices, gpl2])]
    rows = license_scan.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [[name] for name in [*names, "GPL-2.0"]]
    assert {"GPL-2.0", "LGPL-2.1", "AGPL-3.0", "BSD-3-Clause", "CC-BY-SA-4.0"} <= set(names)


def test_languages_of_unseen_texts(spark):
    letters = {"aa": "abcde ", "bb": "cdefg ", "cc": "éèçab "}
    rows = [(i, "".join(random.Random(i).choices(letters[k], k=200)), k)
            for i, k in enumerate(list(letters) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train(docs.where("doc_id < 60"))
    seen = language_id.predict(docs.where("doc_id >= 60"), trees).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in seen)


def test_toxicity_of_unseen_texts(spark):
    # The insults are invented words.
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        insult = " ".join(random.Random(i).sample(["blorgface", "snarkwit", "dunkelpot"], 2))
        rows.append((i, prose(30, i) + (" " + insult if bad else ""), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 400"))
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs, model).collect()}
    assert sum(got[i] == bool(t) for i, _, t in rows[400:]) >= 196
