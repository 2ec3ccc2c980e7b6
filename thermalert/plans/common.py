"""Inputs shared by the queries: each reads its tables from one folder."""

from pyspark.sql import DataFrame, SparkSession

from thermalert.operators import messages as msg
from thermalert.operators import rules as rl
from thermalert.sources.rules import read_rules_table
from thermalert.sources.tables import read_messages, read_table

READINGS_TOPIC = "sensor_messages"
ALERTS_TOPIC = "alert_messages"
RULES_TABLE = "alert_rules"


def decoded_readings(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the readings topic decoded, one per distinct ``msg_id``."""
    return msg.decode_readings(read_messages(spark, base_dir, READINGS_TOPIC), keep)


def decoded_alerts(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the alerts topic decoded, one per distinct ``msg_id``."""
    return msg.decode_alerts(read_messages(spark, base_dir, ALERTS_TOPIC), keep)


def rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid, distinct rules of the rule file."""
    return rl.valid_rules(read_rules_table(spark, base_dir, RULES_TABLE))


def rules_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_rules_table(spark, base_dir, RULES_TABLE)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
