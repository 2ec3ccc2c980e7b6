"""Reading the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from thermalert.session import ensure_workers_import_package
from thermalert.sources.tables import read_table


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table; Python workers can import this package from then on."""
    ensure_workers_import_package(spark)
    return read_table(spark, base_dir, name)
