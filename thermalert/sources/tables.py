"""Batch and streaming access to tables stored as Parquet under one folder.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
part files).  Landed topics use the ``MESSAGES`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables smaller than this are read by one task without harm.
SPREAD_MIN_BYTES = 64 * 1024
# Rows that one task decodes and aggregates at a time when a table is spread.
ROWS_PER_TASK = 250_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a plain scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame, *by: str) -> DataFrame:
    """``df`` spread over tasks when its scan would leave most rows to few of them.

    A Parquet file is divided among tasks by size, but each row group is read by
    one task whole.  So a small table, or a large file with few row groups, would be
    decoded on one core, with all its rows in one task's memory.  Evenly dealt tables are
    not reshuffled.  ``by`` names columns by which rows are aggregated next: rows
    are then spread by them, which takes the place of that shuffle, and no task
    gets many more than ``ROWS_PER_TASK`` rows.  Column pruning and filters still reach the scan.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if size < SPREAD_MIN_BYTES:
        return df
    one_split = int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    if size <= one_split and df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, *by)
    # Without columns, only the row counts in the files' footers are read.
    counts = df.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    busiest, total = counts[0] or 0, counts[1] or 0
    # Rows left to the aggregate's own shuffle meet a fixed number of partitions, however many they are.
    if by and total > ROWS_PER_TASK * slots or busiest > ROWS_PER_TASK and (by or busiest * slots > 2 * total):
        return df.repartition(max(slots, -(-total // ROWS_PER_TASK)), *by)
    return df


def row_count(spark: SparkSession, base_dir: str, *names: str) -> int:
    """Rows of the named tables together, as the footers of their files have them."""
    return sum(spark.read.parquet(table_path(base_dir, name)).count() for name in names)


def dealt(df: DataFrame, n_rows: int | None, *by: str) -> DataFrame:
    """``df`` dealt by the columns ``by``, ready to be grouped by them, about ``ROWS_PER_TASK`` of ``n_rows`` to a task.

    The shuffle of an aggregate has a fixed number of partitions, so where there are nearly
    as many groups as rows, the memory of each task would grow with the table.  Tables
    that give every task slot less than that, or of unknown size, are left to that shuffle.
    """
    tasks = -(-(n_rows or 0) // ROWS_PER_TASK)
    return df.repartition(tasks, *by) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def read_table(spark: SparkSession, base_dir: str, name: str, *by: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spread(spark.read.parquet(table_path(base_dir, name)), *by)


def read_messages(spark: SparkSession, base_dir: str, name: str = "sensor_messages") -> DataFrame:
    """A landed topic as a batch DataFrame with the ``MESSAGES`` schema, copies of a message in one partition."""
    return read_table(spark, base_dir, name, "msg_id")


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema,
    max_files_per_trigger: int | None = None,
    ignore_missing_files: bool = True,
) -> DataFrame:
    """Stream the files of one table with an explicit schema.

    New files dropped next to the table (same name pattern) arrive as new
    micro-batches.  ``max_files_per_trigger`` caps the files per batch;
    ``ignore_missing_files`` lets the stream continue when a listed file has
    been removed, as a topic stream continues past expired offsets.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}.parquet")
        .option("recursiveFileLookup", "false")
        .option("ignoreMissingFiles", str(ignore_missing_files).lower())
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(base_dir)
    # The file source reads a file with one row group in one task; when the
    # table is such a file, spread each micro-batch like a batch scan would.
    batch = spark.read.parquet(table_path(base_dir, name))
    if spread(batch) is not batch:
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def stream_folder(
    spark: SparkSession,
    path: str,
    schema,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    ignore_missing_files: bool = True,
) -> DataFrame:
    """Stream every file dropped into ``path``, oldest first."""
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("ignoreMissingFiles", str(ignore_missing_files).lower())
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_messages(
    spark: SparkSession,
    base_dir: str,
    name: str = "sensor_messages",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed topic as a stream with the ``MESSAGES`` schema."""
    return stream_table(spark, base_dir, name, schemas.MESSAGES, max_files_per_trigger)
