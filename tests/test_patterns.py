"""Patterns in the warehouse table, against plain re-implementations on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelflife import schema as S
from shelflife.operators import baskets, dependencies, drift, hot_spots, misspelling
from shelflife.sources import clustered

from .compare import assert_same_rows, spark_rows


def damaged(rng: random.Random, word: str) -> str:
    k = rng.randrange(len(word))
    return rng.choice([word[:k] + word[k + 1 :], word[:k] + "x" + word[k:], word[:k] + "é" + word[k + 1 :],
                       word[:k] + word[k + 1 : k + 2] + word[k] + word[k + 2 :]])


def one_slip(a: str, b: str) -> bool:
    if a == b:
        return False
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) == 1:
        return any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))
    apart = [k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y]
    return len(a) == len(b) and (len(apart) == 1 or (
        len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]))


def test_misspellings_match_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    words = ["Greek Yogurt", "greek yogurts", "Rice", "rise", "ab", "ba", "a", "", "Crème  Brûlée", "Milk"]
    rows = [w for k, w in enumerate(words) for _ in range(rng.choice([1, 12, 150]) + k)]
    rows += [damaged(rng, rng.choice(words[:6])) for _ in range(150)] + [None, " milk\t", "x" * 300]
    got = misspelling.preferred_names(spark.createDataFrame([(r,) for r in rows], "v string"), "v").collect()
    items = Counter(" ".join(r.lower().split()) for r in rows if r is not None)
    better = {}
    for a, n in items.items():
        found = [(-m, b) for b, m in items.items() if m >= 10 * n and one_slip(a, b)]
        better[a] = min(found)[1] if found else a
    want = {}
    for a in items:
        last = a
        while better[last] != last:
            last = better[last]
        want[a] = (items[a], last)
    assert {r.name: (r["items"], r.preferred_name) for r in got} == want
    assert sum(a != b for a, (_, b) in want.items()) > 20


def items(spark, rows, *columns):
    kinds = {f.name: f.dataType.simpleString() for f in S.PROCESSED_SCHEMA}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in columns))


def test_pairs_of_products_match_plain_counting(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["A", "B", None]), rng.choice([None, *[dt.date(2024, 1, d) for d in range(1, 20)]]),
             rng.choice(["milk", " milk ", "Milk", "rice  pudding", "rice pudding", "eggs", "tofu", None]))
            for _ in range(400)]
    got = baskets.products_wasted_together(
        items(spark, rows, S.RETAILER_DETAIL, S.DATE_COLLECTED, S.FOOD_DETAIL), one_in=3)
    held = defaultdict(set)
    for store, day, food in rows:
        if None not in (store, day, food):
            held[store, day].add(" ".join(food.split()))
    single = Counter(p for b in held.values() for p in b)
    pairs = Counter(p for b in held.values() for p in itertools.combinations(sorted(b), 2))
    n = len(held)
    want = [(a, b, k, k / n, k * n / (single[a] * single[b])) for (a, b), k in pairs.items() if 3 * k >= n]
    assert want and len(want) < len(pairs)
    assert_same_rows(spark_rows(got), want)


def plain_dependencies(rows, names):
    found = {}
    for size in (1, 2, 3):
        for chosen in itertools.combinations(range(len(names)), size):
            groups = defaultdict(set)
            for r in rows:
                if all(r[c] is not None for c in chosen):
                    groups[tuple(r[c] for c in chosen)].add(r)
            done = {c for c in range(len(names)) if c not in chosen
                    and all(len({r[c] for r in g} - {None}) <= 1 for g in groups.values())}
            if all(len(g) == 1 for g in groups.values()):
                done.add(len(names))
            found[chosen] = done - {c for part, d in found.items() if set(part) < set(chosen) for c in d}
    return sorted((",".join(names[c] for c in s), (*names, "*")[c]) for s, d in found.items() for c in d)


@pytest.mark.parametrize("first_look", [5, 1000])
def test_dependencies_match_plain_search(spark, monkeypatch, first_look):
    monkeypatch.setattr(dependencies, "FIRST_LOOK_ROWS", first_look)
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        a, b, c = rng.randrange(6), rng.randrange(5), rng.randrange(4)
        rows.append((a, str(a % 3), b, None if b == 2 else b // 2, c, rng.choice([None, a * 10 + b])))
    rows += rows[:5]
    table = spark.createDataFrame(rows, "a int, b string, c int, d int, e int, f int")
    got = sorted(map(tuple, dependencies.column_dependencies(table).collect()))
    assert got == plain_dependencies(rows, list("abcdef"))
    assert ("a", "b") in got


@pytest.mark.parametrize("second_look", [20, 1000])
def test_dependencies_move_rows_once_for_sets_that_share_a_column(spark, monkeypatch, second_look):
    monkeypatch.setattr(dependencies, "FIRST_LOOK_ROWS", 50)
    monkeypatch.setattr(dependencies, "SECOND_LOOK_ROWS", second_look)
    monkeypatch.setattr(dependencies, "EVEN_SHARE", 0.2)
    plans, refuted = [], dependencies._refuted

    def watched(rows, wanted, width, dealt_by=None):
        plans.append((len(wanted), dealt_by))
        return refuted(rows, wanted, width, dealt_by)

    monkeypatch.setattr(dependencies, "_refuted", watched)
    rng = random.Random(8)
    rows = [(a := rng.randrange(40), b := rng.choice([None, *range(30)]), a % 7, rng.randrange(3),
             None if b is None else a * b % 11) for _ in range(300)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    got = sorted(map(tuple, dependencies.column_dependencies(table).collect()))
    assert got == plain_dependencies(rows, list("abcde"))
    assert any(dealt_by and sets > 1 for sets, dealt_by in plans)


def test_drift_matches_plain_shares(spark):
    rng = random.Random(4)
    rows, mixes = [], [[1, 1, 1, 0], [1, 1, 1, 0], [1, 1, 1, 0], [0, 1, 0, 9]]
    for k, mix in enumerate(mixes):
        for _ in range(300):
            rows.append((f"f{k % 2}{k}", dt.datetime(2024, 1, 1 + k // 2), *rng.choices(
                ["x", "y", None, "z"], weights=mix, k=2)))
    table = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, u string, v string")
    got = {(r.path, r.column_name): r for r in drift.delivery_drift(table, ["u", "v"]).collect()}
    for at, name in ((2, "u"), (3, "v")):
        past: Counter = Counter()
        for k in range(4):
            path = f"f{k % 2}{k}"
            now = Counter(r[at] for r in rows if r[0] == path)
            row, n, before = got[path, name], now.total(), past.total()
            assert row.records == n
            if before:
                distance = sum(abs(now[x] / n - past[x] / before) for x in {*now, *past}) / 2
                a = len({*now, *past}) * math.log(2) + math.log(200 * 6)
                assert math.isclose(row.distance, distance)
                assert math.isclose(row.threshold, math.sqrt(a / (2 * n)) + math.sqrt(a / (2 * before)))
            else:
                assert row.distance is None and row.threshold is None
            assert row.drifted == (k == 3)
            past += now


@pytest.mark.parametrize("pairs_at_once", [1 << 20, 0])
def test_hot_spots_match_plain_clustering(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(hot_spots, "PAIRS_AT_ONCE", pairs_at_once)
    rng = random.Random(5)
    spots = [(40.7, -73.9), (40.7004, -73.9002), (-0.0001, 0.0001), (10.0, 10.0)]
    rows = [(round(y + rng.uniform(-2e-4, 2e-4), 7), round(x + rng.uniform(-2e-4, 2e-4), 7))
            for y, x in spots for _ in range(60)]
    rows += [(rng.uniform(-80, 80), rng.uniform(-170, 170)) for _ in range(60)] + rows[:20]
    valid = [tuple(int(Decimal(str(v)).scaleb(6).quantize(0, ROUND_HALF_UP)) for v in r) for r in rows]
    rows += [(None, 1.0), (95.0, 1.0), (float("nan"), 1.0)]
    got = hot_spots.pickup_hot_spots(items(spark, rows, S.LAT, S.LONG), share=0.05)

    def near(a, b):
        return abs(a[0] - b[0]) <= 200 and abs(a[1] - b[1]) <= 200

    hot = [a for a in valid if sum(near(a, b) for b in valid) >= 0.05 * len(valid)]
    groups: list[list] = []
    for a in hot:
        linked = [g for g in groups if any(near(a, b) for b in g)]
        groups = [g for g in groups if g not in linked] + [[a, *itertools.chain(*linked)]]
    want = [(*min(g), len(g), sum(a for a, _ in g) / len(g) / 1e6, sum(b for _, b in g) / len(g) / 1e6)
            for g in groups]
    assert len(want) >= 3
    assert_same_rows(spark_rows(got), want)
    assert hot_spots.pickup_hot_spots(items(spark, [], S.LAT, S.LONG)).count() == 0


def test_lookups_in_a_clustered_table_read_few_files(spark, scratch_dir):
    rng = random.Random(6)
    rows = [(rng.choice([None, dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(200))]),
             "Big" if rng.random() < 0.3 else f"Store {rng.randrange(40):02}", f"Food {rng.randrange(90):02}", 1.5)
            for _ in range(6000)]
    table = items(spark, rows, S.DATE_COLLECTED, S.RETAILER_DETAIL, S.FOOD_DETAIL, S.DOLLAR_VALUE)
    stored = clustered.write_clustered(table, f"{scratch_dir}/t", rows_per_cell=90)
    assert stored.columns == table.columns
    assert_same_rows(spark_rows(stored), rows)
    shares = clustered.lookup_shares(spark, f"{scratch_dir}/t").collect()
    assert all(r.files >= 64 and r.median_share < 0.5 for r in shares), shares
    small = clustered.write_clustered(table.limit(0), f"{scratch_dir}/empty")
    assert small.count() == 0 and small.columns == table.columns
