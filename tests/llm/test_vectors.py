"""Vector operators against brute force on small random rows."""

from __future__ import annotations

import numpy as np

from shelflife.llm import hamming_search, vector_dedup
from shelflife.llm.components import connected_components


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 32))
    vectors = (centres[rng.integers(0, 30, 400)] + 0.08 * rng.standard_normal((400, 32))).tolist()
    vectors[7] = vectors[8]
    labels = [int(x) for x in rng.integers(0, 2, 400)]
    labels[7] = labels[8]
    odd = [(400, None, 1), (401, [0.0] * 32, 1), (402, [float("nan")] * 32, 1), (403, [], 1),
           (404, vectors[0], None), (None, vectors[0], 0), (405, [None] * 32, 1)]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in vector_dedup.near_duplicates(table).collect()}
    units = np.asarray(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.asarray(labels)[:, None] == np.asarray(labels))
    root = np.arange(400)
    for _ in range(400):
        root = np.where(near, root, 400).min(axis=1)
    np.fill_diagonal(near, False)
    want = {i: (int(near[i].sum()), int(root[i])) for i in range(400)}
    want |= {i: (0, i) for i, _, _ in odd}
    assert sum(n for n, _ in got.values()) > 0
    assert got == want
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0


def test_vectors_meet_in_few_caps_and_across_blocks(spark, monkeypatch):
    sent = []
    store = vector_dedup.materialize

    def watched(df, name):
        stored = store(df, name)
        lists = [c for c, kind in stored.dtypes if kind in ("array<int>", "array<bigint>")]
        sent.extend(stored.selectExpr(f"avg(size({c}))").first()[0] for c in lists)
        return stored

    monkeypatch.setattr(vector_dedup, "materialize", watched)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "MATRIX_ROWS", 7)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 64))
    vectors[:300] = vectors[0] + 0.12 * rng.standard_normal((300, 64))
    vectors = vectors.astype("float32")
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(table).collect()}
    units = vectors.astype("float64")
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    root = np.arange(3000)
    for _ in range(30):
        root = np.where(near, root, 3000).min(axis=1)
    assert near.sum() > 10_000
    assert got == {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(3000)}
    assert len(sent) == 1 and sent[0] < 10


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    codes = [int(x) for x in rng.integers(-(1 << 63), 1 << 63, 300)]
    codes[10:20] = [codes[0] ^ (1 << k) for k in range(10)]
    codes[20:25] = [codes[0]] * 5
    table = spark.createDataFrame([*enumerate(codes), (None, 3), (900, None)], "id long, code long")
    # Repeated rows count once, in the table as in the queries.
    table = table.union(table.where("id < 30"))
    asked = table.where("id % 20 = 0")
    found = hamming_search.nearest_codes(table, asked, k=7).collect()
    for q in range(0, 300, 20):
        best = sorted((((codes[q] ^ c) & ((1 << 64) - 1)).bit_count(), i)
                      for i, c in enumerate(codes) if i != q)[:7]
        mine = sorted((r.rank, r.distance, r.id) for r in found if r.query_id == q)
        assert [(d, i) for _, d, i in mine] == best
    assert hamming_search.nearest_codes(table.limit(0), asked).count() == 0


def test_nearest_codes_of_many_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_CODES", 150)
    monkeypatch.setattr(hamming_search, "QUERIES_TOGETHER", 40)
    monkeypatch.setattr(hamming_search, "PROBES_HELD", 500)
    rng = np.random.default_rng(6)
    codes = rng.integers(-(1 << 63), 1 << 63, 3000)
    # A dense group: many codes share the values of most segments.
    codes[:800] = codes[0] ^ (1 << rng.integers(0, 60, 800)) ^ (1 << rng.integers(0, 60, 800))
    table = spark.createDataFrame([(f"v{i:04}", int(c)) for i, c in enumerate(codes)], "id string, code long")
    found = hamming_search.nearest_codes(table, table.where("substr(id, 2) % 20 = 0"), k=5).collect()
    assert len(found) == 150 * 5
    apart = np.bitwise_count((codes[::20, None] ^ codes).view("uint64")).astype(int)
    for q, distances in enumerate(apart):
        best = sorted((int(d), f"v{i:04}") for i, d in enumerate(distances) if i != 20 * q)[:5]
        assert sorted((r.distance, r.id) for r in found if r.query_id == f"v{20 * q:04}") == best


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
