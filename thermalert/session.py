"""Session-level helpers: durable checkpoint location and Python worker setup."""

import os
import re
import tempfile
import uuid
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Streaming checkpoints and landed outputs of the jobs live below it, so
    they survive the loss of any executor or of the driver machine.  A local
    session that names none gets a fresh scratch folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a shared, durable folder before running this job"
        )
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    root, context = checkpoint_root(df.sparkSession), df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_workers_import_package(spark: SparkSession) -> None:
    """Let Python workers import this package when it is used from a source checkout.

    Pandas UDFs that call helpers of this package unpickle them by module
    name.  Installed packages need nothing; for a checkout, the checkout is
    added to the PYTHONPATH that Spark passes to its Python workers.
    """
    root = str(Path(__file__).resolve().parent.parent)
    env = spark.sparkContext.environment
    current = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in current:
        env["PYTHONPATH"] = os.pathsep.join([root, *current])


SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def stateful_partitions(spark: SparkSession, input_bytes: int) -> int:
    """State partitions for a streaming query over ``input_bytes`` of input.

    At least one per task slot, about one per 64 MB of input, at most sixteen
    per slot.  A stateful query keeps the count of its first run.
    """
    slots = spark.sparkContext.defaultParallelism
    return int(max(slots, min(input_bytes // (64 << 20), 16 * slots)))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Run a block with ``settings``, then restore what was set before."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    Streaming queries snapshot the session configuration when they start, so
    this sizes the state of a query started (and drained) inside the block.
    """
    old = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, old)
