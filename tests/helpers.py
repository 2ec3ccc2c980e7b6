"""Comparison helpers and plain-Python reference implementations for tests."""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

EPOCH = dt.datetime(1970, 1, 1)


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def sort_key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows(df, columns=None, digits=9):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()), key=sort_key)


def normalized(tuples, digits=9):
    return sorted((tuple(norm(x, digits) for x in t) for t in tuples), key=sort_key)


# --- reading and alert decoding, written directly from the wire format rules ---

PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


class Num:
    def __init__(self, text, value):
        self.text = text
        self.value = value


def _loads(text):
    return json.loads(
        text,
        parse_int=lambda s: Num(s, int(s)),
        parse_float=lambda s: Num(s, float(s)),
        parse_constant=lambda s: Num(s, float(s.replace("Infinity", "inf"))),
    )


def parse_time(text):
    if PLAIN.match(text):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    m = ISO.match(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if m.group(3):
        base += dt.timedelta(microseconds=int((m.group(3)[1:] + "000000")[:6]))
    zone = m.group(4)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _number_text(v):
    if isinstance(v, Num):
        return v.text
    return None


def _object(value):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = _loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_reading(value):
    """(sensor_id, timestamp, temperature, humidity, is_object) of one payload."""
    obj = _object(value)
    if obj is None:
        return (None, None, None, None, False)
    sid = obj.get("sensor_id")
    sensor_id = sid if isinstance(sid, str) else _number_text(sid)
    ts = obj.get("timestamp")
    if isinstance(ts, str):
        timestamp = parse_time(ts)
    elif isinstance(ts, Num) and isinstance(ts.value, int):
        timestamp = EPOCH + dt.timedelta(seconds=ts.value)
    else:
        timestamp = None

    def measure(v):
        return float(v.value) if isinstance(v, Num) else None

    return (sensor_id, timestamp, measure(obj.get("temperature")), measure(obj.get("humidity")), True)


def decode_alert(value):
    obj = _object(value)
    if obj is None:
        return (None,) * 6
    w = obj.get("window")

    def bound(name):
        if not isinstance(w, dict):
            return None
        t = w.get(name)
        return parse_time(t) if isinstance(t, str) and "T" in t else None

    def measure(v):
        return float(v.value) if isinstance(v, Num) else None

    code = obj.get("code")
    code = code if isinstance(code, str) else _number_text(code)
    message = obj.get("message") if isinstance(obj.get("message"), str) else None
    return (bound("start"), bound("end"), measure(obj.get("t_avg")), measure(obj.get("h_avg")), code, message)


def exact_rounded_mean(values):
    """Mean of the finite values on their shortest decimal forms, rounded half away from zero."""
    vals = [Decimal(repr(v)) for v in values if v is not None and math.isfinite(v)]
    if not vals:
        return None
    mean = sum(vals) / Decimal(len(vals))
    return float(mean.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def window_starts(ts, size=60, slide=30):
    us = int((ts - EPOCH) / dt.timedelta(microseconds=1))
    last = us - (us % (slide * 1_000_000))
    starts = []
    s = last
    while s > us - size * 1_000_000:
        starts.append(EPOCH + dt.timedelta(microseconds=s))
        s -= slide * 1_000_000
    return starts


def assert_rows_close(got, expected, rel=1e-9, abs_tol=1e-9):
    """Row lists equal, floats within a relative tolerance (rows sorted by their non-float fields)."""

    def key(row):
        return sort_key(tuple(x for x in row if not isinstance(x, float)))

    def clean(rows_):
        return sorted((tuple(norm(x, 15) for x in r) for r in rows_), key=key)

    g, e = clean(got), clean(expected)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
