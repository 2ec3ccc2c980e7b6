"""Property tests: round trips of the wire formats and invariance to partitioning."""

import datetime as dt

from helpers import rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermalert.functions import codec
from thermalert.operators import windows as win

# Generated values stand in for real alerts and readings.
TIMES = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
    lambda t: t.replace(microsecond=(t.microsecond // 1000) * 1000)
)
MEANS = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32).map(float))
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20))

ALERT = st.tuples(st.one_of(st.none(), TIMES), st.one_of(st.none(), TIMES), MEANS, MEANS, TEXT, TEXT)
READING = st.tuples(
    st.one_of(st.none(), st.integers(min_value=0, max_value=10**12).map(str), TEXT),
    st.one_of(st.none(), TIMES.map(lambda t: t.replace(microsecond=0))),
    MEANS,
    MEANS,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ALERT, min_size=1, max_size=40))
def test_alert_encoding_round_trips(spark, alerts):
    df = spark.createDataFrame(
        [(i, *a) for i, a in enumerate(alerts)],
        "msg_id bigint, window_start timestamp, window_end timestamp, t_avg double, h_avg double, code string, message string",
    )
    encoded = df.select(
        "msg_id",
        codec.encode_alert(
            F.col("window_start"), F.col("window_end"), F.col("t_avg"), F.col("h_avg"), F.col("code"), F.col("message")
        ).cast("binary").alias("value"),
    )
    decoded = codec.with_alert_fields(encoded).drop("value", "is_object")
    assert rows(decoded) == rows(df)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(READING, min_size=1, max_size=40))
def test_reading_encoding_round_trips(spark, readings):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(readings)],
        "msg_id bigint, sensor_id string, timestamp timestamp, temperature double, humidity double",
    )
    encoded = df.select(
        "msg_id",
        codec.encode_reading(F.col("sensor_id"), F.col("timestamp"), F.col("temperature"), F.col("humidity"))
        .cast("binary")
        .alias("value"),
    )
    decoded = codec.with_reading_fields(encoded).drop("value", "is_object")
    assert rows(decoded) == rows(df)


def test_window_means_do_not_depend_on_partitioning(spark, sf001):
    from thermalert.plans import common

    readings = common.decoded_readings(spark, sf001)
    base = rows(win.window_means(readings))
    assert rows(win.window_means(readings.repartition(7, "sensor_id"))) == base
    assert rows(win.window_means(readings.coalesce(1))) == base
