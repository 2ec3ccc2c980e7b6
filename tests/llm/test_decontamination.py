import random
import re

import pytest

from thermalert.llm import decontamination
from thermalert.llm.decontamination import contamination, cut_passages, drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else ()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(hit), sorted(map(str, found))


@pytest.fixture(scope="module")
def tables(spark):
    # Random invented words; documents hold parts of items at every offset.
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "Be", "cé", "d1", "e"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 4, 25, 14, 7, 0])] + [(90, None), (2, text(15))]
    docs = [(i, text(rng.randrange(60)), "x") for i in range(60)]
    for i, (_, item) in enumerate(items * 6):
        own = (item or "").split()
        cut = rng.randrange(5)
        docs.append((100 + i, f"{text(i % 13)}, {'--'.join(own[cut : cut + 9 + i % 5]).replace('a', 'A')}!\n{text(3)}", None))
    docs += [(500, None, None), (501, "", "y"), (502, "?!", None)]
    schema = "long, text string, kind string"
    return (
        spark.createDataFrame(docs, f"doc_id {schema}").repartition(3),
        spark.createDataFrame([(*i, "k") for i in items], f"item_id {schema}"),
        docs,
        items,
    )


@pytest.mark.parametrize("limit", [0, 10_000])
def test_equals_brute_force(tables, limit, monkeypatch):
    docs, benchmark, rows, items = tables
    monkeypatch.setattr(decontamination.find_passages, "__defaults__", (10, limit))
    got = {r.doc_id: (r.n_hit, r["items"]) for r in contamination(docs, benchmark).collect()}
    want = {d: h for d, t, _ in rows if (h := plain_hits(t, items))[0]}
    assert got == want and 20 < len(want)


def test_removal(tables):
    docs, benchmark, rows, items = tables
    clean = {d for d, t, _ in rows if not plain_hits(t, items)[0]}
    kept = drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == clean and kept.columns == docs.columns
    cut = {r.doc_id: r.text for r in cut_passages(docs, benchmark).collect()}
    for d, t, _ in rows:
        assert len(plain_words(cut[d])) == len(plain_words(t)) - plain_hits(t, items)[0]
        assert d not in clean or cut[d] == t


def test_empty_tables(tables):
    docs, benchmark, _, _ = tables
    assert find_passages(docs, benchmark.limit(0)).count() == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0
