"""Batch jobs that write: alerts and readings to topics or folders, rejects aside.

Each job computes its rows once (persisted), writes nothing for an empty
result, and returns the rows it wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from thermalert.operators import clocks, quality
from thermalert.operators import placements as pl
from thermalert.operators import rules as rl
from thermalert.plans import alerting, common, messages, placements
from thermalert.session import checkpointed
from thermalert.sources.tables import read_messages, row_count
from thermalert.streaming.jobs import Publisher


def _write_values(values: DataFrame, path: str | None, publisher: Publisher | None) -> int:
    """Write the ``value`` column as keyless messages and/or JSON lines; return the row count."""
    values = values.select("value").persist()
    try:
        n = values.count()
        if n == 0:
            return 0
        if publisher:
            publisher.publish(values)
        if path:
            values.write.mode("overwrite").text(path)
        return n
    finally:
        values.unpersist()


def publish_batch_alerts(
    spark: SparkSession, base_dir: str, path: str | None = None, publisher: Publisher | None = None
) -> int:
    """Run the alerting job once over the landed readings and publish the alert JSON.

    Returns the number of alerts published; nothing is written when there are none.
    """
    return _write_values(alerting.alert_job_batch(spark, base_dir), path, publisher)


def publish_reading_values(
    spark: SparkSession, base_dir: str, path: str | None = None, publisher: Publisher | None = None
) -> int:
    """Publish the typed readings in the sensors' wire JSON, one keyless message per row."""
    return _write_values(messages.publish_readings(spark, base_dir), path, publisher)


def quarantine_and_pass(spark: SparkSession, base_dir: str, quarantine_path: str) -> DataFrame:
    """Write reading messages that fail validation to ``quarantine_path``; return the valid readings."""
    m = read_messages(spark, base_dir, common.READINGS_TOPIC)
    quality.quarantined_readings(m, ("broker_ts",)).write.mode("overwrite").parquet(quarantine_path)
    return quality.passing_readings(m)


def load_rules_with_rejects(spark: SparkSession, base_dir: str, rejects_path: str) -> DataFrame:
    """The valid rules; invalid ones, with their reason, go to ``rejects_path``."""
    text = common.rules_text(spark, base_dir)
    rl.rule_rejects(text).write.mode("overwrite").parquet(rejects_path)
    return rl.valid_rules(text)


def publish_building_alerts(
    spark: SparkSession, base_dir: str, unplaced_path: str, path: str | None = None, publisher: Publisher | None = None
) -> int:
    """Publish the alerts of every building; readings of no known building go to ``unplaced_path``.

    Returns the number of alerts published.
    """
    placed = checkpointed(placements.placed_readings(spark, base_dir))
    placed.where("building is null").write.mode("overwrite").parquet(unplaced_path)
    alerts = placements.building_alerts(placed, common.rules(spark, base_dir), row_count(spark, base_dir, *placements.READINGS))
    return _write_values(alerts, path, publisher)


def repair_register(spark: SparkSession, base_dir: str, never_counting_path: str) -> DataFrame:
    """The placement history; placements that never count go to ``never_counting_path``."""
    register = common.table(spark, base_dir, placements.REGISTER)
    history = checkpointed(pl.placement_history(register))
    pl.never_counting(register, history).write.mode("overwrite").parquet(never_counting_path)
    return history


def repair_clocks(spark: SparkSession, base_dir: str, clocks_path: str) -> DataFrame:
    """Readings with repaired times; the sensors whose clocks need setting go to ``clocks_path``."""
    readings = messages.timed_readings(spark, base_dir)
    offsets = checkpointed(clocks.clock_offsets(readings))
    clocks.clocks_to_set(offsets).write.mode("overwrite").parquet(clocks_path)
    return clocks.repair_times(readings, offsets)
