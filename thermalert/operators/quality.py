"""Validation of landed messages: quarantine, plausibility and key checks.

Checks are narrow projections evaluated before any shuffle; only the small
set of failing messages is deduplicated and carries its raw text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalert.functions import codec

# White space that may pad an id: ASCII controls and Unicode separators.
BLANK_TEXT = r"^[\s\p{Z}]*$"

# Physically plausible ranges for a building sensor, inclusive.
TEMPERATURE_RANGE = (-40.0, 85.0)
HUMIDITY_RANGE = (0.0, 100.0)


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_TEXT)


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def reading_reject_reason() -> Column:
    """First failing check of a decoded reading message, null when it passes.

    Expects the columns added by ``codec.with_reading_fields``.
    """
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("sensor_id").isNull() | is_blank(F.col("sensor_id")), F.lit("no_sensor"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(_missing(F.col("temperature")) & _missing(F.col("humidity")), F.lit("no_measure"))
    )


def with_reading_checks(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with their decoded fields and ``reason`` (null for valid ones)."""
    decoded = codec.with_reading_fields(messages.select("msg_id", *keep, "value"))
    return decoded.withColumn("reason", reading_reject_reason())


def quarantined_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reading messages that fail a check, one per ``msg_id``, with the raw text."""
    checked = with_reading_checks(messages, keep).where(F.col("reason").isNotNull())
    return checked.select(
        "msg_id", *keep, "reason", codec.payload_text_lenient(F.col("value")).alias("raw")
    ).distinct()


def passing_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reading messages that pass every check, decoded, one per ``msg_id``."""
    checked = with_reading_checks(messages, keep).where(F.col("reason").isNull())
    return checked.select(
        "msg_id", *keep, "sensor_id", "timestamp", "temperature", "humidity"
    ).distinct()


def alert_reject_reason() -> Column:
    """First failing check of a decoded alert message, null for a complete alert.

    Expects the columns added by ``codec.with_alert_fields``.
    """
    start, end = F.col("window_start"), F.col("window_end")
    length_us = F.unix_micros(end) - F.unix_micros(start)
    off_grid = F.pmod(F.unix_micros(start), F.lit(30_000_000)) != 0
    value = F.col("value")
    return (
        F.when(value.isNull() | (F.length(value) == 0) | ~F.col("is_object"), F.lit("not_json"))
        .when(start.isNull() | end.isNull(), F.lit("no_window"))
        .when((length_us != F.lit(60_000_000)) | off_grid, F.lit("bad_window"))
        .when(F.col("code").isNull() | is_blank(F.col("code")), F.lit("no_code"))
        .when(F.col("message").isNull(), F.lit("no_message"))
    )


def quarantined_alerts(messages: DataFrame) -> DataFrame:
    """Alert messages that do not decode into a complete alert, with the reason."""
    decoded = codec.with_alert_fields(messages.select("msg_id", "value"))
    checked = decoded.withColumn("reason", alert_reject_reason()).where(F.col("reason").isNotNull())
    return checked.select(
        "msg_id", "reason", codec.payload_text_lenient(F.col("value")).alias("raw")
    ).distinct()


def implausible(readings: DataFrame) -> DataFrame:
    """Readings whose temperature or humidity is NaN or outside its plausible range."""
    t, h = F.col("temperature"), F.col("humidity")
    t_bad = F.coalesce(F.isnan(t) | (t < TEMPERATURE_RANGE[0]) | (t > TEMPERATURE_RANGE[1]), F.lit(False))
    h_bad = F.coalesce(F.isnan(h) | (h < HUMIDITY_RANGE[0]) | (h > HUMIDITY_RANGE[1]), F.lit(False))
    return readings.select(
        "msg_id", "sensor_id", "timestamp", "temperature", "humidity",
        t_bad.alias("t_bad"), h_bad.alias("h_bad"),
    ).where(F.col("t_bad") | F.col("h_bad"))


def key_mismatches(messages: DataFrame) -> DataFrame:
    """Keyed messages whose key is not ``sensor-<sensor_id>`` of their payload."""
    keyed = codec.with_reading_fields(
        messages.where(F.col("msg_key").isNotNull()).select("msg_id", "msg_key", "value")
    ).select("msg_id", codec.payload_text_lenient(F.col("msg_key")).alias("key_text"), "sensor_id")
    expected = F.concat(F.lit("sensor-"), F.col("sensor_id"))
    mismatch = F.col("sensor_id").isNull() | (F.col("key_text") != expected)
    return keyed.where(mismatch).distinct()


def trimmed(text: Column) -> Column:
    """Text without white space at both ends, no-break spaces included."""
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normalized_sensor_id(text: Column) -> Column:
    """Id trimmed of white space; an all-digit id loses its leading zeros."""
    plain = trimmed(text)
    digits_only = plain.rlike(r"^[0-9]+$")
    stripped = F.regexp_replace(plain, r"^0+", "")
    return F.when(digits_only, F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(plain)


def plausible(measure: str, limits: tuple[float, float]) -> Column:
    """A measure, or null where it is missing, NaN or outside its plausible range."""
    return F.when(F.col(measure).between(*limits), F.col(measure))

