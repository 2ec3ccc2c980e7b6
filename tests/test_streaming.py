import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from helpers import rows
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalert import schemas
from thermalert.plans import alerting, common, messages, sensors, streams
from thermalert.streaming import sinks

BASE = dt.datetime(2024, 1, 1)
T_WITH_BATCH = T.StructType([*schemas.ALERTS.fields, T.StructField("batch_id", T.LongType())])
MESSAGE_ARROW = pa.schema(
    [
        ("msg_id", pa.int64()),
        ("topic", pa.string()),
        ("kafka_partition", pa.int32()),
        ("kafka_offset", pa.int64()),
        ("broker_ts", pa.timestamp("us", tz="UTC")),
        ("msg_key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def _drop_batch(folder, batch, readings, start_id):
    """Write one landed file of reading messages; file order follows ``batch``."""
    records = []
    for i, (second, temperature) in enumerate(readings):
        ts = "null" if second is None else f'"{(BASE + dt.timedelta(seconds=second)):%Y-%m-%d %H:%M:%S}"'
        payload = f'{{"sensor_id": 1, "timestamp": {ts}, "temperature": {temperature}, "humidity": 50}}'
        records.append(
            {
                "msg_id": start_id + i,
                "topic": "readings",
                "kafka_partition": 0,
                "kafka_offset": start_id + i,
                "broker_ts": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=batch),
                "msg_key": None,
                "value": payload.encode(),
            }
        )
    path = f"{folder}/batch-{batch:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, MESSAGE_ARROW), path)
    os.utime(path, (1_000_000 + batch, 1_000_000 + batch))




def _window_rows(spark, path):
    out = sinks.read_output(spark, path, streams.WINDOW_WITH_BATCH)
    return sorted(
        (r["batch_id"], int((r["window_start"] - BASE).total_seconds()), r["t_avg"]) for r in out.collect()
    )


def test_one_batch_stream_equals_batch_over_closed_windows(spark, sf001):
    stream_rows = rows(streams.alert_job_stream(spark, sf001))
    batch = alerting.alert_job_batch(spark, sf001)
    readings = common.decoded_readings(spark, sf001)
    cutoff = readings.agg(F.max("timestamp").alias("m")).collect()[0]["m"] - dt.timedelta(seconds=10)
    assert stream_rows == rows(batch.where(F.col("window_end") <= F.lit(cutoff)))

    closed = rows(streams.closed_window_averages(spark, sf001))
    assert closed == rows(alerting.window_averages(spark, sf001).where(F.col("window_end") <= F.lit(cutoff)))

    per_sensor = rows(streams.sensor_window_alerts_stream(spark, sf001))
    assert per_sensor == rows(
        alerting.sensor_window_alerts(spark, sf001).where(F.col("window_end") <= F.lit(cutoff))
    )


def test_events_stream_count(spark, data_root):
    assert streams.events_closed_window_alerts(spark, f"{data_root}/sf0.01").count() == 30195


def test_hourly_rollup_matches_closed_alerts(spark, sf001):
    alerts = alerting.window_alerts(spark, sf001)
    readings = common.decoded_readings(spark, sf001)
    watermark = readings.agg(F.max("timestamp").alias("m")).collect()[0]["m"] - dt.timedelta(seconds=10)
    hour = F.date_trunc("hour", "window_start")
    expected = (
        alerts.withColumn("hour_start", hour)
        .where(F.col("hour_start") + F.expr("INTERVAL 3660 SECONDS") <= F.lit(watermark))
        .groupBy("hour_start", "code")
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("window_start").alias("n_windows"))
    )
    assert rows(streams.hourly_alert_counts_stream(spark, sf001)) == rows(expected)


def test_keyed_streams_equal_their_batch_queries(spark, sf001, odd):
    for base in (sf001, odd):
        distinct = messages.distinct_readings(spark, base).drop("copies")
        assert rows(streams.distinct_readings_stream(spark, base)) == rows(distinct)
        assert rows(streams.latest_reading_stream(spark, base)) == rows(sensors.latest_reading_per_sensor(spark, base))


def test_land_readings_once_per_message(spark, sf001):
    landed = streams.land_readings_stream(spark, sf001)
    assert landed.count() == landed.select("msg_id").distinct().count()
    from thermalert.operators import quality

    passing = quality.passing_readings(spark.read.parquet(f"{sf001}/sensor_messages.parquet"))
    assert landed.count() == passing.count()


def _drop_readings(folder, name, readings, start_id, mtime):
    """One landed file of reading messages: (second, temperature, humidity)."""
    records = []
    for i, (second, temperature, humidity) in enumerate(readings):
        ts = f"{(BASE + dt.timedelta(seconds=second)):%Y-%m-%d %H:%M:%S}"
        payload = f'{{"sensor_id": 1, "timestamp": "{ts}", "temperature": {temperature}, "humidity": {humidity}}}'
        records.append(
            {
                "msg_id": start_id + i, "topic": "readings", "kafka_partition": 0, "kafka_offset": start_id + i,
                "broker_ts": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "msg_key": None, "value": payload.encode(),
            }
        )
    path = f"{folder}/{name}.parquet"
    pq.write_table(pa.Table.from_pylist(records, MESSAGE_ARROW), path)
    os.utime(path, (mtime, mtime))


def test_reading_files_inspectors_and_replays(spark, sf001):
    from thermalert.operators import rules as rl
    from thermalert.operators import windows as win

    typed = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    cutoff = typed.agg(F.max("timestamp")).collect()[0][0] - dt.timedelta(seconds=10)
    batch = rl.match_rules(win.window_means(typed), common.rules(spark, sf001))
    got = streams.alert_job_reading_files(spark, sf001)
    assert rows(got.drop("value")) == rows(batch.where(F.col("window_end") <= F.lit(cutoff)))

    assert rows(streams.inspect_readings(spark, sf001)) == rows(alerting.decode_readings(spark, sf001))
    assert rows(streams.inspect_alerts(spark, sf001)) == rows(alerting.decode_alerts(spark, sf001))

    report = streams.rate_limited_replay(spark, sf001, max_messages=200).collect()
    for name in ("sensor_messages", "alert_messages"):
        sizes = [r["n_rows"] for r in report if r["topic"] == name]
        assert sum(sizes) == spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert max(sizes) <= 200

    late = streams.late_data_drop(spark, sf001).collect()
    assert sum(r["input_rows"] for r in late) == spark.read.parquet(f"{sf001}/sensor_messages.parquet").count()
    assert all(r["dropped_by_watermark"] >= 0 for r in late)
