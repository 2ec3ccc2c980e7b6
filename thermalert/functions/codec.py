"""JSON decoding and encoding of readings and alerts.

Decoding never fails: bad input gives nulls.  Payload fields are parsed as
VARIANT so that a JSON number can be told apart from a quoted one, which
typed parsing would silently convert.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalert.functions import timeparse

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_READING_FIELDS = "sensor_id VARIANT, timestamp VARIANT, temperature VARIANT, humidity VARIANT"
_ALERT_FIELDS = "window VARIANT, t_avg VARIANT, h_avg VARIANT, code VARIANT, message VARIANT"
# Marks the end of a payload while it is parsed; no payload can know it.
_END_MARK = uuid.uuid4().hex


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text; null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def payload_text_lenient(value: Column) -> Column:
    """The payload as UTF-8 text with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def variant_double(v: Column) -> Column:
    """A JSON number as a double (NaN and infinities kept); null for anything else."""
    return F.when(_is_number(_kind(v)), F.try_variant_get(v, "$", "double"))


_JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
_FLAT_VALUE = rf'({_JSON_STRING})|[\[{{](?:[^"\[\]{{}}]|{_JSON_STRING})*+[\]}}]'
# Nested values are taken out from within, so many levels deep.
_NESTED_LEVELS = 5


def _own_members(payload: Column) -> Column:
    """The text of a JSON object without the lists and objects in it."""
    text = F.regexp_replace(payload_text(payload), r"^\s*\{|\}\s*\z", "")
    for _ in range(_NESTED_LEVELS):
        text = F.regexp_replace(text, _FLAT_VALUE, "$1")
    return text


def _text_or_number(payload: Column, name: str, v: Column, kind: Column) -> Column:
    """A JSON string unchanged or a JSON number as it is written; null for anything else.

    Parsing rewrites numbers such as ``7.0`` and ``1e3``, so these are looked
    up in the payload: the object's last number of that name that has the
    parsed value.
    """
    text = F.try_variant_get(v, "$", "string")
    written = F.regexp_extract_all(_own_members(payload), F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda t: t.try_cast("double") == F.try_variant_get(v, "$", "double"))
    return F.when(kind.isin("STRING", "BIGINT"), text).when(_is_number(kind), F.coalesce(F.try_element_at(same, F.lit(-1)), text))


def _once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The expression is produced by a generator (``inline`` of a one-element
    array).  Many later expressions refer to it, and a filter on any of them
    would otherwise be pushed below and inline a copy of ``expr`` per
    reference; the optimizer never pushes predicates on generated columns
    below the generator.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def _parsed(df: DataFrame, value: str, fields: str) -> DataFrame:
    """Parse the payload once into ``_p`` and flag whether it was one JSON object.

    The text is parsed as the first element of a list that ends with a mark:
    the parser stops after one value, so text that follows an object, or closes the
    list itself, would otherwise go unnoticed.
    """
    marked = F.concat(F.lit("["), payload_text(F.col(value)), F.lit(f',{{"_end":"{_END_MARK}"}}]'))
    element = f"{fields.replace(' VARIANT', ': VARIANT')}, _end: STRING"
    parsed = _once(df, "_l", F.from_json(marked, f"ARRAY<STRUCT<{element}>>", _PARSE_OPTIONS))
    ends = (F.size("_l") == 2) & (F.get("_l", F.lit(1))["_end"] == _END_MARK)
    only = F.when(ends, F.get("_l", F.lit(0)))
    return parsed.withColumn("_p", only).withColumn("is_object", F.col("_p").isNotNull())


def with_reading_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded reading fields of the binary payload ``value``.

    Adds ``sensor_id``, ``timestamp``, ``temperature``, ``humidity`` and
    ``is_object``; ``is_object`` is false for a null payload, invalid UTF-8
    and text that is not one JSON object, and all four fields are then null.
    """
    p = _parsed(df, value, _READING_FIELDS)

    def v(name: str) -> Column:
        return F.col(f"_p.{name}")

    ts_kind = _kind(v("timestamp"))
    kinds = _once(
        p,
        "_k",
        F.struct(
            _kind(v("sensor_id")).alias("sensor_id"),
            _kind(v("temperature")).alias("temperature"),
            _kind(v("humidity")).alias("humidity"),
            F.when(ts_kind == "STRING", F.try_variant_get(v("timestamp"), "$", "string")).alias("ts_text"),
            F.when(ts_kind == "BIGINT", F.try_variant_get(v("timestamp"), "$", "bigint")).alias("ts_seconds"),
        ),
    )

    def k(name: str) -> Column:
        return F.col(f"_k.{name}")

    def measure(name: str) -> Column:
        return F.when(_is_number(k(name)), F.try_variant_get(v(name), "$", "double"))

    timestamp = F.coalesce(
        timeparse.parse_reading_time(k("ts_text")), timeparse.epoch_seconds_time(k("ts_seconds"))
    )
    sensor_id = _text_or_number(F.col(value), "sensor_id", v("sensor_id"), k("sensor_id"))
    obj = F.col("is_object")
    fields = _once(
        kinds,
        "_f",
        F.struct(
            F.when(obj, sensor_id).alias("sensor_id"),
            F.when(obj, timestamp).alias("timestamp"),
            F.when(obj, measure("temperature")).alias("temperature"),
            F.when(obj, measure("humidity")).alias("humidity"),
        ),
    )
    return fields.select(*df.columns, "_f.*", obj)


def with_alert_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded alert fields of the binary payload ``value``.

    Adds ``window_start``, ``window_end``, ``t_avg``, ``h_avg``, ``code``,
    ``message`` and ``is_object``.
    """
    p = _parsed(df, value, _ALERT_FIELDS)
    parts = _once(
        p,
        "_w",
        F.struct(
            _kind(F.col("_p.window")).alias("kind"),
            F.try_variant_get(F.col("_p.window"), "$.start", "variant").alias("start"),
            F.try_variant_get(F.col("_p.window"), "$.end", "variant").alias("end"),
        ),
    )
    kinds = _once(
        parts,
        "_k",
        F.struct(
            _kind(F.col("_w.start")).alias("start"),
            _kind(F.col("_w.end")).alias("end"),
            _kind(F.col("_p.t_avg")).alias("t_avg"),
            _kind(F.col("_p.h_avg")).alias("h_avg"),
            _kind(F.col("_p.code")).alias("code"),
            _kind(F.col("_p.message")).alias("message"),
        ),
    )
    def k(name: str) -> Column:
        return F.col(f"_k.{name}")

    is_window = F.col("_w.kind").startswith("OBJECT")

    def bound(name: str) -> Column:
        text = F.when(k(name) == "STRING", F.try_variant_get(F.col(f"_w.{name}"), "$", "string"))
        return F.when(is_window, timeparse.parse_iso_time(text))

    def measure(name: str) -> Column:
        return F.when(_is_number(k(name)), F.try_variant_get(F.col(f"_p.{name}"), "$", "double"))

    code = _text_or_number(F.col(value), "code", F.col("_p.code"), k("code"))
    message = F.when(k("message") == "STRING", F.try_variant_get(F.col("_p.message"), "$", "string"))
    obj = F.col("is_object")
    return kinds.select(
        *[c for c in df.columns],
        F.when(obj, bound("start")).alias("window_start"),
        F.when(obj, bound("end")).alias("window_end"),
        F.when(obj, measure("t_avg")).alias("t_avg"),
        F.when(obj, measure("h_avg")).alias("h_avg"),
        F.when(obj, code).alias("code"),
        F.when(obj, message).alias("message"),
        obj,
    )


# A mean that is no finite number, which is written with quotes; quotes within a string are escaped, so none matches.
_QUOTED_MEAN = r'("[th]_avg":)"(NaN|-?Infinity)"'


def encode_alert(
    window_start: Column,
    window_end: Column,
    t_avg: Column,
    h_avg: Column,
    code: Column,
    message: Column,
    leading: tuple[tuple[str, Column], ...] = (),
) -> Column:
    """The published alert JSON: ``{"window":{"start","end"},"t_avg","h_avg","code","message"}``.

    Times are ISO-8601 UTC with milliseconds and ``Z``; null fields are left
    out, and the window is left out when both of its times are null.  NaN is
    written bare, as the readings have it.
    ``leading`` adds fields before the window, such as the sensor id of a
    per-sensor alert.
    """
    window = F.when(
        window_start.isNotNull() | window_end.isNotNull(),
        F.struct(window_start.alias("start"), window_end.alias("end")),
    )
    record = F.struct(
        *[c.alias(name) for name, c in leading],
        window.alias("window"),
        t_avg.alias("t_avg"),
        h_avg.alias("h_avg"),
        code.alias("code"),
        message.alias("message"),
    )
    text = F.to_json(record, {"timestampFormat": timeparse.ALERT_TIME_FORMAT, "timeZone": "UTC"})
    return F.regexp_replace(text, _QUOTED_MEAN, "$1$2")


def json_string_literal(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes included, non-ASCII unescaped."""
    quoted = F.to_json(F.array(text))
    return quoted.substr(F.lit(2), F.length(quoted) - F.lit(2))


# Plain decimal integer that fits a signed 64-bit number, without a leading zero.
_PLAIN_INTEGER = r"^(0|[1-9][0-9]{0,18})\z"


def encode_reading(sensor_id: Column, ts: Column, temperature: Column, humidity: Column) -> Column:
    """The sensors' wire JSON: ``{"sensor_id": 7, "timestamp": "...", ...}``.

    A comma and a space separate fields and a colon and a space follow each
    name.  The id is a JSON number when it is a plain decimal integer and a
    string otherwise; the time is ``yyyy-MM-dd HH:mm:ss`` in UTC; NaN is
    written bare; null fields are left out.
    """
    is_number = sensor_id.rlike(_PLAIN_INTEGER) & sensor_id.try_cast("bigint").isNotNull()
    id_json = F.when(is_number, sensor_id).when(sensor_id.isNotNull(), json_string_literal(sensor_id))
    parts = [
        F.concat(F.lit('"sensor_id": '), id_json),
        F.concat(F.lit('"timestamp": "'), timeparse.format_reading_time(ts), F.lit('"')),
        F.concat(F.lit('"temperature": '), temperature.cast("string")),
        F.concat(F.lit('"humidity": '), humidity.cast("string")),
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
