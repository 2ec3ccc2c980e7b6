"""Batch queries of the alerting core: readings -> windows -> rules -> alerts.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected on the driver.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert.functions import codec
from thermalert.operators import events as ev
from thermalert.operators import rules as rl
from thermalert.operators import windows as win
from thermalert.operators.alerts import alert_episodes as _episodes
from thermalert.operators.alerts import codes_per_window, flapping, hits_per_rule
from thermalert.operators.causes import causing_sensors
from thermalert.plans import common
from thermalert.sources.tables import row_count

ALERT_VALUE_COLUMNS = [*rl.ALERT_COLUMNS, "value"]


def decode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed reading message decoded into the four reading fields."""
    return common.decoded_readings(spark, base_dir)


def decode_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed alert message decoded into window, means, code and message."""
    return common.decoded_alerts(spark, base_dir)


def encode_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded alerts encoded back into the published JSON form."""
    a = common.decoded_alerts(spark, base_dir)
    return a.select(
        "msg_id",
        codec.encode_alert(
            F.col("window_start"), F.col("window_end"), F.col("t_avg"), F.col("h_avg"),
            F.col("code"), F.col("message"),
        ).alias("value"),
    )


def load_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid, distinct rules with numeric bounds."""
    return common.rules(spark, base_dir)


def rule_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that fail validation, with the reason."""
    return rl.rule_rejects(common.rules_text(spark, base_dir))


def reading_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decoded reading with a time, once per sliding window that holds it."""
    return win.assign_windows(common.decoded_readings(spark, base_dir))


def _window_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return win.window_means(common.decoded_readings(spark, base_dir))


def window_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Building-wide rounded means per 60 s window sliding by 30 s."""
    return _window_averages(spark, base_dir)


def window_rule_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every window paired with every valid rule."""
    pairs = rl.pair_with_rules(_window_averages(spark, base_dir), common.rules(spark, base_dir))
    return pairs.select("window_start", "window_end", "t_avg", "h_avg", *rl.RULE_COLUMNS)


def window_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (window, matching valid rule)."""
    return rl.match_rules(_window_averages(spark, base_dir), common.rules(spark, base_dir))


def with_alert_value(alerts: DataFrame) -> DataFrame:
    """Alerts with their published JSON ``value``."""
    return alerts.withColumn(
        "value",
        codec.encode_alert(
            F.col("window_start"), F.col("window_end"), F.col("t_avg"), F.col("h_avg"),
            F.col("code"), F.col("message"),
        ),
    )


def alert_job_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerting job run once over all landed readings, with the JSON to publish."""
    return with_alert_value(window_alerts(spark, base_dir))


def custom_window_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerting over five-minute windows sliding by one minute."""
    windows = win.pane_means(common.decoded_readings(spark, base_dir), (), size_seconds=300, slide_seconds=60)
    return rl.match_rules(windows, common.rules(spark, base_dir))


def sensor_window_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded means per sensor and sliding window."""
    readings = common.decoded_readings(spark, base_dir).where(F.col("sensor_id").isNotNull())
    return win.window_means(readings, ("sensor_id",), n_readings=row_count(spark, base_dir, common.READINGS_TOPIC))


def sensor_window_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor window means matched against the valid rules."""
    return rl.match_rules(
        sensor_window_averages(spark, base_dir), common.rules(spark, base_dir), ("sensor_id",)
    )


def window_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extreme finite measures per sliding window."""
    return win.window_extremes(reading_windows(spark, base_dir))


def window_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, sensors and usable measures per sliding window."""
    return win.window_counts(reading_windows(spark, base_dir))


def window_alert_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window, the sorted codes that fire (empty when none)."""
    windows = _window_averages(spark, base_dir)
    alerts = rl.match_rules(windows, common.rules(spark, base_dir))
    return codes_per_window(windows, alerts)


def rule_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every valid rule, the number of windows it fires on, zero included."""
    return hits_per_rule(_window_averages(spark, base_dir), common.rules(spark, base_dir))


def alert_counts_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert totals per code and message with the first and last alerting window."""
    return (
        window_alerts(spark, base_dir)
        .groupBy("code", "message")
        .agg(
            F.count(F.lit(1)).alias("n_alerts"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )


def alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Back-to-back alerting windows of one rule merged into episodes."""
    return _episodes(window_alerts(spark, base_dir), step_seconds=win.DEFAULT_SLIDE_SECONDS)


def alert_causing_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each alert the sensors without whose readings it would not have fired."""
    n_readings = row_count(spark, base_dir, common.READINGS_TOPIC)
    return causing_sensors(common.decoded_readings(spark, base_dir), common.rules(spark, base_dir), n_readings)


def alert_flapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules that fire and clear three or more times within one UTC hour."""
    return flapping(alert_episodes(spark, base_dir))


# Default reporting period of the gap-free window series (UTC).
SERIES_START = "2025-03-03 00:00:00"
SERIES_END = "2025-03-10 00:00:00"


def _utc_micros(text: str) -> int:
    """Microseconds since the epoch of ``yyyy-MM-dd HH:mm:ss`` read as UTC."""
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


def window_series(
    spark: SparkSession,
    averages: DataFrame,
    period_start: str,
    period_end: str,
    size: int = win.DEFAULT_SIZE_SECONDS,
    slide: int = win.DEFAULT_SLIDE_SECONDS,
) -> DataFrame:
    """Every window start of the period, left-joined with the window means.

    The starts are generated by ``spark.range`` over window indexes, so the
    series is spread over tasks however long the period is.
    """
    slide_us = slide * 1_000_000
    first = -(-_utc_micros(period_start) // slide_us)
    stop = -(-_utc_micros(period_end) // slide_us)
    series = spark.range(first, stop).select(
        F.timestamp_micros(F.col("id") * F.lit(slide_us)).alias("window_start")
    )
    series = series.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size} SECONDS"))
    joined = series.join(
        averages.select("window_start", "t_avg", "h_avg", F.lit(True).alias("has_data")),
        "window_start",
        "left",
    )
    return joined.select(
        "window_start", "window_end", "t_avg", "h_avg",
        F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data"),
    )


def window_series_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free series of window means over the reporting period, empty windows marked."""
    return window_series(spark, _window_averages(spark, base_dir), SERIES_START, SERIES_END)


def events_window_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerting query over the shared events table with the four shipped rules."""
    readings = ev.events_as_readings(common.table(spark, base_dir, "events"))
    windows = win.window_means(readings)
    return rl.match_rules(windows, ev.shipped_rules(spark))

