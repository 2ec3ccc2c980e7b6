"""Queries that know where each sensor hung: readings by building and room, and checks of the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert.functions import codec
from thermalert.operators import calibration, placements
from thermalert.operators import rules as rl
from thermalert.operators import windows as win
from thermalert.operators.messages import READING_FIELDS
from thermalert.operators.quality import normalized_sensor_id
from thermalert.plans import common, messages
from thermalert.sources.tables import row_count

REGISTER = "sensor_placements"
# The tables that ``all_readings`` brings together.
READINGS = (common.READINGS_TOPIC, "sensor_readings")


def all_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the topic, each once, and of the gateway files, with cleaned sensor ids."""
    topic = messages.distinct_readings(spark, base_dir).select(READING_FIELDS)
    files = messages.typed_readings_clean(spark, base_dir).select(READING_FIELDS)
    return topic.unionByName(files).withColumn("sensor_id", normalized_sensor_id(F.col("sensor_id")))


def placed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings with the placement, building and room their sensor had at that time."""
    return placements.place_readings(all_readings(spark, base_dir), common.table(spark, base_dir, REGISTER))


def building_alerts(placed: DataFrame, rules: DataFrame, n_placed: int) -> DataFrame:
    """Alerts of each building's own window means, with the JSON to publish; ``placed`` has up to ``n_placed`` rows."""
    windows = win.window_means(placed.where("building is not null"), ("building",), n_readings=n_placed)
    alerts = rl.match_rules(windows, rules, ("building",))
    value = codec.encode_alert(*[F.col(c) for c in rl.ALERT_COLUMNS], leading=(("building", F.col("building")),))
    return alerts.withColumn("value", value)


def building_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerting job run for every building by itself."""
    n_placed = row_count(spark, base_dir, *READINGS)
    return building_alerts(placed_readings(spark, base_dir), common.rules(spark, base_dir), n_placed)


def building_climate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily temperatures and humidity per room, per building and over all buildings."""
    return placements.climate_report(placed_readings(spark, base_dir))


def sensor_register_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor that reports or is registered, and whether its registration fits its readings."""
    return placements.register_audit(placed_readings(spark, base_dir), common.table(spark, base_dir, REGISTER))


def placement_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The register as one history for each sensor, without overlaps."""
    return placements.placement_history(common.table(spark, base_dir, REGISTER))


def sensor_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each sensor reads above or below the other sensors of its building."""
    return calibration.sensor_offsets(placed_readings(spark, base_dir))
