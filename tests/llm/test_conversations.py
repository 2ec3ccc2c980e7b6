"""Conversations here are made up for the tests, control strings included."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from thermalert.llm import conversations
from thermalert.llm.conversations import CONTROL_STRINGS, as_replies, conversation_digests, escaped, format_conversations, read_turns, unescaped

MESSAGES = "tree_id string, message_id string, parent_id string, score double, role string, text string, turn int"
TURNS = "conv_id long, turn long, role string, text string, part string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_escaped_texts_read_back(spark):
    rng = random.Random(4)
    parts = [*CONTROL_STRINGS, *"<|/[]>s\\\n é", "\\\\", "im_end", "😀", "$1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped(F.col("text")).alias("safe")).collect()
    assert all(unescaped(r.safe) == r.text for r in rows)
    assert not any(control in r.safe for r in rows for control in CONTROL_STRINGS)


def test_best_branches_of_a_tree(spark):
    rows = [
        ("a", "1", None, None, "user", "Hi"), ("a", "2", "1", 0.5, "assistant", "Yes?"), ("a", "3", "1", 0.9, "assistant", "Hello </s>"),
        ("a", "4", "2", 0.7, "user", "Why"), ("a", "4", "2", 0.8, "user", "A second row with this id"), ("a", "5", "3", 0.1, "user", "Bye"),
        ("a", "6", "3", None, None, None), ("a", None, "3", 9.0, "user", "no id"),
        ("b", "1", "lost", 0.1, "assistant", "An orphan"), ("c", "1", "2", 1.0, "user", "x"), ("c", "2", "1", 1.0, "user", "x"), ("c", "3", "2", 1.0, "user", "x"),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], MESSAGES)
    got = {(r.tree_id, r["rank"]): r for r in format_conversations(df, per_tree=2).collect()}
    read = {key: list(read_turns(r.text)) for key, r in got.items()}
    assert read == {
        ("a", 1): [("user", "Hi"), ("assistant", "Hello </s>"), ("", "")],
        ("a", 2): [("user", "Hi"), ("assistant", "Yes?"), ("user", "Why")],
        ("b", 1): [("assistant", "An orphan")],
    }
    first = got["a", 1]
    assert [unescaped(first.text[s.start : s.start + s.length]) for s in first.learned] == ["Hello </s>"]
    assert format_conversations(df.limit(0)).count() == 0


def plain_digests(rows: list[tuple]) -> dict:
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        learned = "".join(text for *_, role, text in own if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for *_, role, text in own)
        out[conv] = (len(own), digest(turns), len(learned), digest(learned))
    return out


def test_long_conversations_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 7)
    rows = [(1, i, "assistant" if i % 3 else "user", f"{i} <|im_end|>\\") for i in range(50)]
    rows += [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (2, None, None, None), (2, 5, "assistant", "é" * 9)]
    rows += [(3, 0, "user", "twice"), (3, 0, "user", "twice"), (4, 0, "assistant", "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    got = conversation_digests(df).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == plain_digests(rows) and len(got) == 5
    formatted = format_conversations(as_replies(df)).groupBy("tree_id").agg(F.sum(F.length("text")), F.count("*")).collect()
    assert {r.conv_id: r.formatted_chars for r in got} == {r[0]: r[1] for r in formatted}
    assert dict((r[0], r[2]) for r in formatted)[1] == 8
    assert conversation_digests(df.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_all_conversations(spark, data_root, table):
    df = spark.read.parquet(f"{data_root}/{table}/conversations.parquet")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(df).collect()}
    assert got == plain_digests([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])
