import random

from pyspark.sql import functions as F

from thermalert.llm.toxicity import SWAPS, Model, document_toxicity, fit, with_toxicity


def test_held_out_accuracy(spark, data_root):
    scored = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    n = scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in n}
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.8
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.95


def test_groups_are_treated_alike(spark):
    # Invented texts: one group is mentioned mostly in toxic ones.
    rng = random.Random(3)
    plain = ["walk", "house", "tree", "river", "bread", "music", "cloud", "stone"]
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.9 if toxic else 0.05) else "christians" if rng.random() < 0.4 else "music"
        rows.append((i, " ".join([*rng.sample(plain, 4), group, *(["scumbag"] if toxic and rng.random() < 0.8 else [])]), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(df.drop("toxic"), df.drop("text"))
    test = spark.createDataFrame([(g, f"house and {g}") for g in ("muslims", "christians")] + [("bad", "scumbag")], "k string, text string")
    score = {r.k: r.score for r in with_toxicity(test, model).collect()}
    assert abs(score["muslims"] - score["christians"]) < 0.15
    assert score["bad"] > 0.7 > score["muslims"]
    assert SWAPS["muslims"] != "muslims"


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", None), (2, "", None), (3, "wort " * 100_000, "b")], "doc_id long, text string, x string")
    scored = with_toxicity(df, Model(-1.0, {}))
    assert scored.count() == 4 and scored.where(F.abs(F.col("score") - 0.2689) < 1e-3).count() == 4
    empty = df.limit(0).withColumn("toxic", F.lit(1))
    assert with_toxicity(df, fit(empty, empty)).count() == 4
