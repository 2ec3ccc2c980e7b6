import corpus_pipeline


def test_whole_run(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf01)
    kept = packed.select("doc_id").distinct()
    assert 0.4 * docs.count() < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_take_odd_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0
        result = stage(spark, docs, odd)
        assert result.count() > 0
        if stage is not corpus_pipeline.packed:
            assert result.columns == docs.columns


def test_short_benchmark_items_remove_nothing(spark, scratch):
    # Invented texts and items.
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "A day in Paris."), (2, f"In Paris: {passage}.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, f"{passage} eleven")], "item_id long, text string")
    items.limit(1).write.parquet(f"{scratch}/short/benchmark.parquet")
    items.write.parquet(f"{scratch}/both/benchmark.parquet")
    left = lambda name: sorted(r.doc_id for r in corpus_pipeline.without_benchmark_passages(spark, docs, f"{scratch}/{name}").collect())
    assert (left("short"), left("both")) == ([1, 2], [1])
