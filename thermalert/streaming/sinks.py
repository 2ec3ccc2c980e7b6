"""Micro-batch sinks: compute each batch once, preview it, write it idempotently.

Writes are keyed by batch id (dynamic partition overwrite of the batch's own
partition), so a batch that Spark retries after a failure replaces its own
earlier output instead of adding to it.  Together with a durable checkpoint
this makes every sink here exactly-once.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch below ``path``, replacing any earlier attempt of the same batch."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Everything written below ``path`` by ``write_batch``; empty when nothing was written."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        # Only empty batches were written: the folder holds no data files.
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def show_preview(batch: DataFrame, order: list, n: int, label: str, batch_id: int) -> None:
    """Print the batch's row count and its first ``n`` rows in ``order``, untruncated."""
    total = batch.count()
    print(f"{label} batch {batch_id}: {total} rows")
    if n > 0:
        batch.orderBy(*order).show(n, truncate=False)


def fan_out(
    steps: Sequence[Callable[[DataFrame, int], None]],
    skip_empty: bool = True,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that runs every step on one persisted copy of the batch.

    The batch is computed once for all sinks; stateful upstream operators
    therefore run once per micro-batch.  Empty batches are skipped unless
    ``skip_empty`` is false.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if skip_empty and batch.isEmpty():
                return
            for step in steps:
                step(batch, batch_id)
        finally:
            batch.unpersist()

    return run
