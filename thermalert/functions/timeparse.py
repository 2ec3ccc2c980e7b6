"""Strict, zone-independent parsing and formatting of event times.

Times without an offset mean UTC.  Parsing appends ``Z`` to such text before
the cast, so results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of the sensors: "2025-03-03 10:00:05", no zone.
PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# ISO-8601 with optional fraction and optional offset or Z.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
ISO_WITH_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# Epoch seconds accepted as event times: years 0001 to 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_utc_instant(text: Column) -> Column:
    with_zone = F.when(text.rlike(ISO_WITH_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 ``yyyy-MM-ddTHH:mm:ss[.f][offset|Z]`` to an instant; null otherwise."""
    return F.when(text.rlike(ISO_TIME), _as_utc_instant(text))


def parse_reading_time(text: Column) -> Column:
    """The sensors' plain UTC form or ISO-8601 to an instant; null otherwise."""
    return F.when(text.rlike(PLAIN_TIME) | text.rlike(ISO_TIME), _as_utc_instant(text))


def epoch_seconds_time(seconds: Column) -> Column:
    """Whole epoch seconds to an instant; null when out of the calendar's range."""
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def format_reading_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, fractions of a second dropped.

    ``to_csv`` takes the zone as an option; ``date_format`` would use the
    session's, where some UTC times do not exist.
    """
    text = F.to_csv(F.struct(ts), {"timestampFormat": READING_TIME_FORMAT, "timeZone": "UTC"})
    return F.when(ts.isNotNull(), text)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def hour_start(ts: Column) -> Column:
    """The UTC hour that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def minute_start(ts: Column) -> Column:
    """The UTC minute that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(60_000_000)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
