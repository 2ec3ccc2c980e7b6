import numpy as np
import pytest
from pyspark.sql import functions as F

from thermalert.llm import hard_negatives
from thermalert.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, best string"


def plain_negatives(rows: list[tuple], step: int) -> set[tuple]:
    """Positives and negatives by sorting all rows anew for every anchor and positive."""
    whole = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows}
    out = set()
    for anchor in (i for i in whole if i % step == 0):
        label, vector = whole[anchor]
        ranked = sorted((-int(v @ vector), i) for i, (_, v) in whole.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in ranked if whole[i][0] == label][:5]:
            window = [(i, -s) for s, i in ranked if whole[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            out |= {(anchor, positive, rank + 1, i, score, s) for rank, (i, s) in enumerate(window[:3])}
    return out


@pytest.fixture()
def small_cells(monkeypatch):
    monkeypatch.setattr(hard_negatives, "STRIP", 7)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 3)
    monkeypatch.setattr(hard_negatives, "VECTORS_AT_ONCE", 11)


def test_equals_sorting_everything(spark, small_cells):
    rng = np.random.default_rng(3)
    # Few distinct values make many equal scores; a third of the rows are copies.
    vectors = np.concatenate([rng.integers(-1, 3, size=(200, 5)) / 8, np.repeat([[0.25] * 5], 100, axis=0)])
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 5), (400, None, [1.0] * 5), (410, 1, None), (420, 1, [None] * 5), (430, 1, [float("nan")] * 5)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    expected = plain_negatives(rows, 10)
    assert len(got) == len(expected) > 300 and set(got) == expected


def test_few_rows(spark):
    df = spark.createDataFrame([(0, 1, [1.0], "x"), (0, 1, [1.0], "x"), (1, 1, [1.0], "x"), (2, 2, [0.9], "x"), (3, 2, [], "x"), (4, 2, [-1.0], "x")], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert mine_hard_negatives(df, F.col("vec_id") == 9).count() == 0
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_embeddings(spark, sf001):
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
    assert {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 50 == 0).collect()} == plain_negatives(rows, 50)
