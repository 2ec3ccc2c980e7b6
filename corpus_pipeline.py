"""From raw documents to packed training sequences, in five stages.

Toxic documents go, lines repeated across documents go, one document of each
group of near copies stays, documents with benchmark passages go, and the rest
is packed into sequences.  Each stage is written as Parquet below the
session's checkpoint folder and read again, so a lost executor costs at most
the stage at hand.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from thermalert.llm.tables import corpus_table
from thermalert.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    model = toxicity.fit(docs, corpus_table(spark, sf_dir, "labels").where(~toxicity.is_held_out()))
    scored = toxicity.with_toxicity(docs, model, score="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that another document keeps."""
    n_chars = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", n_chars)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no full window of the benchmark; items shorter than a window remove nothing."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"), short_items=False)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, by sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents table, after all stages."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
