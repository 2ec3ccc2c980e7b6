import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermalert.llm import line_dedup
from thermalert.llm.line_dedup import (
    CuckooFilter, add_documents, delete_documents, drop_repeated_lines, lines_to_drop, references, repeated_keys,
)

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def plain(rows):
    holders = {}
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, []).append(doc_id)
    gone = {k: max(d) for k, d in holders.items() if len(k) >= 20 and len(d) >= 3}
    return {d: "\n".join(x for x in (t or "").split("\n") if gone.get(key(x), d) == d) for d, t in rows}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    pool = [f"{'Ünïque ' if i % 3 else ''}line number {i} of the pool" for i in range(30)] + ["short", "", "x" * 19, "x" * 20]
    out = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", "\r", " "]) for _ in range(rng.randrange(9)))) for i in range(80)]
    return [*out, (100, None), (101, ""), (102, "\n"), (103, "a\n" * 20_000)]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_equals_brute_force(spark, rows, broadcast_keys, monkeypatch):
    monkeypatch.setattr(line_dedup.lines_to_drop, "__defaults__", (20, broadcast_keys))
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, at int, key string")
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    want = plain(rows)
    assert {r.doc_id: r.text or "" for r in got.collect()} == want
    assert any(want[d] != (t or "") for d, t in rows)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_rows_with_one_id_and_different_texts(spark):
    line = "a line that three documents repeat"
    rows = [(1, f"{line}\nonly here"), (1, f"another text\n{line}"), (2, line)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, "another text"), (1, "only here"), (2, line)]


def test_record_is_reversible(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    old, new = docs.where("doc_id < 50"), docs.where("doc_id >= 50")
    both = add_documents(references(old), new)
    assert repeated_keys(both).exceptAll(repeated_keys(references(docs))).count() == 0
    after = repeated_keys(delete_documents(both, new))
    assert sorted(after.collect()) == sorted(repeated_keys(references(old)).collect())
    assert lines_to_drop(old, after).select(F.explode("dropped")).count() > 0


def test_filter_inserts_and_deletes():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**63, 3000, np.int64)).view(np.uint64)
    held = CuckooFilter(keys[:1000])
    for k in keys[1000:2000]:
        held.insert(int(k))
    assert held.holds(keys[:2000]).all() and held.holds(keys[2000:]).mean() < 0.01
    for k in keys[:1500]:
        held.delete(int(k))
    assert held.holds(keys[1500:2000]).all() and held.holds(keys[:1500]).mean() < 0.01
