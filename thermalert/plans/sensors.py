"""Per-sensor and per-hour analytics over the deduplicated readings."""

from pyspark.sql import DataFrame, SparkSession

from thermalert.operators import clusters, quality
from thermalert.operators import sensors
from thermalert.plans import common
from thermalert.plans.messages import ARRIVAL, distinct_readings
from thermalert.session import checkpointed
from thermalert.sources.tables import row_count


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_readings(spark, base_dir)


def sensor_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, readings, first and last event time and active days per sensor."""
    return sensors.activity(common.decoded_readings(spark, base_dir))


def sensor_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from event time to broker arrival per sensor."""
    return sensors.arrival_delay(common.decoded_readings(spark, base_dir, ("broker_ts",)))


def hourly_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max and mean of both measures per sensor and UTC hour."""
    return sensors.hourly_stats(_readings(spark, base_dir))


def daily_sensor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, mean and sample standard deviation per sensor and UTC day."""
    return sensors.daily_summary(_readings(spark, base_dir))


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical temperature and humidity per sensor and hour of the UTC day."""
    return sensors.hour_of_day_profile(_readings(spark, base_dir))


def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest reading of each sensor by event time."""
    return sensors.latest_per_sensor(_readings(spark, base_dir))


def hottest_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten sensors by their highest hourly mean temperature."""
    return sensors.hottest(sensors.hourly_stats(_readings(spark, base_dir)))


def approx_sensors_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and approximate distinct sensors per UTC hour."""
    return sensors.hourly_distinct_sensors(_readings(spark, base_dir))


def approx_hourly_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of both measures per UTC hour."""
    return sensors.hourly_percentiles(_readings(spark, base_dir))


def hourly_median_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median temperature per UTC hour."""
    return sensors.hourly_median(_readings(spark, base_dir))


def reading_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings four or more standard deviations from their sensor's baseline."""
    return sensors.anomaly_scores(_readings(spark, base_dir))


def sensor_humidity_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of humidity against temperature per sensor."""
    return sensors.humidity_regression(_readings(spark, base_dir))


def sensor_temperature_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature drift in degrees per day per sensor."""
    return sensors.temperature_trend(_readings(spark, base_dir))


def hourly_temperature_ar1(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-step autoregressive fit of the building-wide hourly mean temperature."""
    return sensors.hourly_ar1(_readings(spark, base_dir))


def sensor_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences longer than ten minutes between consecutive readings of a sensor."""
    return sensors.gaps(_readings(spark, base_dir))


def sensor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions per sensor, split by silences over five minutes."""
    return sensors.sessions(_readings(spark, base_dir))


def stuck_sensor_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of ten or more consecutive identical temperatures of one sensor."""
    return sensors.stuck_runs(_readings(spark, base_dir))


def sensor_rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature of each reading and the five before it, per sensor."""
    return sensors.rolling_mean(_readings(spark, base_dir))


def sensor_ewma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially smoothed temperature per sensor in event-time order."""
    return sensors.smoothed(_readings(spark, base_dir))


def sensor_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors grouped by similar daily temperature and humidity profiles."""
    return clusters.profile_clusters(sensors.hour_of_day_profile(_readings(spark, base_dir)))


def sensor_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: volume, time and clock problems, implausible values and frozen runs, with the issues found."""
    # Four checks read the messages, which are decoded once.
    decoded = checkpointed(common.decoded_readings(spark, base_dir, ARRIVAL))
    readings = sensors.distinct_readings(decoded, row_count(spark, base_dir, common.READINGS_TOPIC))
    return sensors.health_report(
        decoded, readings, sensors.stuck_runs(readings), quality.implausible(decoded)
    )
