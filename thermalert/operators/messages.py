"""Landed topic messages: deduplication and decoding.

Rows of a landed topic that share a ``msg_id`` are whole-row copies of one
delivered message (landing replays).  Decoding is a narrow projection, so it
runs before the deduplicating shuffle: only the few decoded columns move,
never the raw payload.  Because copies agree in every column, the decoded
rows are deduplicated with ``distinct()``, a hash aggregate on the columns
themselves that combines copies map-side and needs no sort.
"""

from pyspark.sql import DataFrame
from thermalert.functions import codec

READING_FIELDS = ["sensor_id", "timestamp", "temperature", "humidity"]
ALERT_FIELDS = ["window_start", "window_end", "t_avg", "h_avg", "code", "message"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``; replays are whole-row copies, merged as equal rows."""
    return messages.distinct()


def decode_readings(messages: DataFrame, keep: tuple[str, ...] = (), with_flag: bool = False) -> DataFrame:
    """Decode every message into reading fields, one row per distinct ``msg_id``.

    ``keep`` names envelope columns to carry along (``broker_ts``, ...).
    ``with_flag`` adds ``is_object``, false when the payload is not one JSON
    object.
    """
    extra = ["is_object"] if with_flag else []
    decoded = codec.with_reading_fields(messages.select("msg_id", *keep, "value"))
    return decoded.select("msg_id", *keep, *READING_FIELDS, *extra).distinct()


def decode_alerts(messages: DataFrame, keep: tuple[str, ...] = (), with_flag: bool = False) -> DataFrame:
    """Decode every alert message, one row per distinct ``msg_id``."""
    extra = ["is_object"] if with_flag else []
    decoded = codec.with_alert_fields(messages.select("msg_id", *keep, "value"))
    return decoded.select("msg_id", *keep, *ALERT_FIELDS, *extra).distinct()


def decode_readings_stream(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stateless decoding for streams; copies of one ``msg_id`` are not merged."""
    decoded = codec.with_reading_fields(messages.select("msg_id", *keep, "value"))
    return decoded.select("msg_id", *keep, *READING_FIELDS)
