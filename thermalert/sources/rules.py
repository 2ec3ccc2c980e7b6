"""The alert rule file, read with an explicit schema.

Bounds stay text on the way in; ``operators.rules`` turns them into numbers
and rejects rules that do not validate.
"""

from pyspark.sql import DataFrame, SparkSession

from thermalert import schemas
from thermalert.sources.tables import read_table


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV rule file with a header and double-quoted messages."""
    return (
        spark.read.schema(schemas.RULES_TEXT)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_rules_table(spark: SparkSession, base_dir: str, name: str = "alert_rules") -> DataFrame:
    """The rule file landed as a table with the ``RULES_TEXT`` columns."""
    df = read_table(spark, base_dir, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.RULES_TEXT.fields])
