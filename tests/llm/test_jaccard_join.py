import random
import re

import numpy as np

from thermalert.llm.components import connected_components
from thermalert.llm.jaccard_join import bitmap, drop_near_duplicates, most_in_common, near_duplicates


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return {n: root(n) for n in nodes}


def make_rows():
    # Random invented words: chains of edited copies, shared passages and odd texts.
    rng = random.Random(6)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice(["é", "o", "Ü", "x"]) + rng.choice("rstuvw")
    passage = " ".join(word() for _ in range(40))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE\ntwo"), (5, "one two three four five"), (6, "one two three four five six")]
    for family in range(25):
        words = [word() for _ in range(rng.choice([6, 9, 20, 60, 200]))]
        for _ in range(rng.randrange(1, 9)):
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = word()
            text = rng.choice([" ", "  ", "\n"]).join(words)
            rows.append((len(rows), f"{passage} {text}" if family % 5 == 0 else text))
    return [*rows, (len(rows), "long " * 50_000)]


def test_equals_brute_force(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, `set` string, size int").repartition(5)
    sets = {d: plain_set(t) for d, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = plain_components(sets, [p for p in pairs if sets[p[1]]])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {d: (len(s), want[d]) for d, s in sets.items()}
    assert len(set(want.values())) < len(want) - 30
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_of_near_copies_and_of_similar_texts(spark):
    # Copies changed little link; those changed more share most of their text and still don't.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for changes in [2] * 200 + [11] * 200 + [5] * 100:
        words = base.copy()
        for at in rng.sample(range(150), changes):
            words[at] = f"x{rng.random()}"
        rows.append((len(rows), " ".join(words)))
    sets = {d: plain_set(t) for d, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = plain_components(sets, pairs)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in got} == want and 100 < len(set(want.values())) < 400


def test_rows_without_id_stay(spark):
    rows = [(None, "one two three four five six"), (None, None), (3, "one two three four five six"), (4, "one two three four five six")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, rows[0][1]), (3, rows[2][1])]


def test_bitmaps_bound_the_overlap():
    rng = np.random.default_rng(2)
    for _ in range(300):
        pool = np.unique(rng.integers(0, 2**63, 400, np.int64)).view(np.uint64)
        a, b = (np.sort(rng.choice(pool, rng.integers(1, 300), replace=False)) for _ in range(2))
        common = len(np.intersect1d(a, b))
        assert common <= most_in_common(bitmap(a), len(a), bitmap(b), len(b)) <= min(len(a), len(b))


def test_components(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(100, 140)] + [(0, i) for i in range(50, 90)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [e for e in edges if e[0] != e[1]]
    assert got == plain_components({n for e in edges for n in e}, edges)
