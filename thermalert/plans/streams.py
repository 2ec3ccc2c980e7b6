"""Streaming queries run to completion over the landed tables.

Each function streams a landed table (new files dropped next to it arrive
as new micro-batches), drains the backlog into a fresh folder below the
session's checkpoint directory and returns what the job wrote.  Calling a
job function again with the same folders resumes from its checkpoint.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalert import schemas
from thermalert.operators import events as ev
from thermalert.plans import common
from thermalert.session import new_run_dir, session_settings, shuffle_partitions, stateful_partitions
from thermalert.sources.tables import ROWS_PER_TASK, estimated_bytes, stream_folder, stream_messages, stream_table, table_path
from thermalert.streaming import jobs, notifications, replay, sinks, tables

ALERT_VALUE_SCHEMA = T.StructType([*schemas.ALERTS.fields, T.StructField("value", T.StringType())])
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("t_avg", T.DoubleType()),
        T.StructField("h_avg", T.DoubleType()),
    ]
)
WINDOW_WITH_BATCH = T.StructType([*WINDOW_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
READING_ROW_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), *schemas.READINGS.fields])
ALERT_ROW_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), *schemas.ALERTS.fields])


def _sized(spark: SparkSession, base_dir: str, *names: str):
    """Size the state of a streaming query by the tables it reads."""
    size = sum(estimated_bytes(spark.read.parquet(table_path(base_dir, n))) for n in names)
    return shuffle_partitions(spark, stateful_partitions(spark, size))


def alert_job_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming alerting job over the readings topic; alerts of closed windows, each once."""
    run = new_run_dir(spark, "alert_job_stream")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.alert_job(messages, common.rules(spark, base_dir), f"{run}/alerts", f"{run}/checkpoint")
    return sinks.read_output(spark, f"{run}/alerts", ALERT_VALUE_SCHEMA)


def alerts_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming alerting job upserting every batch into a keyed alerts table."""
    run = new_run_dir(spark, "alerts_table_merge")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.alert_job(
            messages, common.rules(spark, base_dir), f"{run}/alerts", f"{run}/checkpoint", merge_into=f"{run}/table"
        )
    return sinks.read_output(spark, f"{run}/table", schemas.ALERTS)


def closed_window_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming window means, each window emitted once when the watermark closes it."""
    run = new_run_dir(spark, "closed_window_averages")
    readings = jobs.readings_for_windows(stream_messages(spark, base_dir, common.READINGS_TOPIC))
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.closed_windows_job(readings, f"{run}/windows", f"{run}/checkpoint")
    return sinks.read_output(spark, f"{run}/windows", WINDOW_SCHEMA)


def events_closed_window_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events alerting query as a stream: alerts of windows closed by the watermark."""
    run = new_run_dir(spark, "events_closed_window_alerts")
    events = stream_table(spark, base_dir, "events", schemas.EVENTS)
    readings = ev.events_as_readings(events)
    with _sized(spark, base_dir, "events"):
        jobs.readings_alert_job(readings, ev.shipped_rules(spark), f"{run}/alerts", f"{run}/checkpoint")
    return sinks.read_output(spark, f"{run}/alerts", schemas.ALERTS)


def alert_job_reading_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming alerting job fed by typed reading files."""
    run = new_run_dir(spark, "alert_job_reading_files")
    readings = stream_table(spark, base_dir, "sensor_readings", schemas.READINGS)
    with _sized(spark, base_dir, "sensor_readings"):
        jobs.readings_alert_job(readings, common.rules(spark, base_dir), f"{run}/alerts", f"{run}/checkpoint")
    return sinks.read_output(spark, f"{run}/alerts", ALERT_VALUE_SCHEMA)


def sensor_window_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming per-sensor alerting: each sensor's closed windows matched once."""
    run = new_run_dir(spark, "sensor_window_alerts_stream")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.alert_job(
            messages, common.rules(spark, base_dir), f"{run}/alerts", f"{run}/checkpoint", per_sensor=True
        )
    schema = T.StructType([T.StructField("sensor_id", T.StringType()), *schemas.ALERTS.fields])
    return sinks.read_output(spark, f"{run}/alerts", schema)


def alert_notifications_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming notifications: one when an alert has set in and one when it is over."""
    run = new_run_dir(spark, "alert_notifications_stream")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        notifications.notification_job(messages, common.rules(spark, base_dir), f"{run}/changes", f"{run}/checkpoint")
    return sinks.read_output(spark, f"{run}/changes", T.StructType.fromDDL(notifications.CHANGES))


def hourly_alert_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming rollup of alerts per UTC hour and code, each hour once."""
    run = new_run_dir(spark, "hourly_alert_counts_stream")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.hourly_alert_counts_job(messages, common.rules(spark, base_dir), f"{run}/hours", f"{run}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("hour_start", T.TimestampType()),
            T.StructField("code", T.StringType()),
            T.StructField("n_alerts", T.LongType()),
            T.StructField("n_windows", T.LongType()),
        ]
    )
    return sinks.read_output(spark, f"{run}/hours", schema)


def distinct_readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming deduplication: each (sensor, event time) passed on once, first arrival."""
    run = new_run_dir(spark, "distinct_readings_stream")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.first_arrivals_job(messages, f"{run}/readings", f"{run}/checkpoint")
    schema = T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ])
    return sinks.read_output(spark, f"{run}/readings", schema)


def latest_reading_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming current state: each sensor's latest reading, updated in place."""
    run = new_run_dir(spark, "latest_reading_stream")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.latest_state_job(messages, f"{run}/latest", f"{run}/checkpoint")
    schema = T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ])
    return sinks.read_output(spark, tables.newest_version(spark, f"{run}/latest") or f"{run}/latest", schema)


def land_readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the readings topic by event date, exactly once per message, bad ones quarantined."""
    run = new_run_dir(spark, "land_readings_stream")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.land_readings_job(messages, f"{run}/readings", f"{run}/quarantine", f"{run}/checkpoint")
    schema = T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        *schemas.READINGS.fields,
        T.StructField("event_date", T.DateType()),
    ])
    return sinks.read_output(spark, f"{run}/readings", schema)


def readings_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded readings upserted into a date-partitioned table keyed by sensor and event time."""
    run = new_run_dir(spark, "readings_upsert")
    decoded = common.decoded_readings(spark, base_dir, ("broker_ts", "kafka_partition", "kafka_offset"))
    keyed = decoded.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    tables.upsert_readings(keyed, f"{run}/table")
    schema = T.StructType([
        *schemas.READINGS.fields,
        T.StructField("event_date", T.DateType()),
        T.StructField("msg_id", T.LongType()),
    ])
    return sinks.read_output(spark, f"{run}/table", schema)


def inspect_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the readings topic: per batch, the row count and first 30 readings by time."""
    run = new_run_dir(spark, "inspect_readings")
    messages = stream_messages(spark, base_dir, common.READINGS_TOPIC)
    order = [F.col("timestamp").asc_nulls_first(), F.col("msg_id")]
    with _sized(spark, base_dir, common.READINGS_TOPIC):
        jobs.inspect_job(messages, jobs.decode_reading_rows, order, 30, f"{run}/rows", f"{run}/checkpoint", "readings")
    return sinks.read_output(spark, f"{run}/rows", READING_ROW_SCHEMA)


def inspect_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the alerts topic: per batch, the row count and first 20 alerts by window."""
    run = new_run_dir(spark, "inspect_alerts")
    messages = stream_messages(spark, base_dir, common.ALERTS_TOPIC)
    order = [F.col("window_start").asc_nulls_first(), F.col("window_end").asc_nulls_first(), F.col("msg_id")]
    with _sized(spark, base_dir, common.ALERTS_TOPIC):
        jobs.inspect_job(messages, jobs.decode_alert_rows, order, 20, f"{run}/rows", f"{run}/checkpoint", "alerts")
    return sinks.read_output(spark, f"{run}/rows", ALERT_ROW_SCHEMA)


# Messages per micro-batch when replaying a landed topic for monitoring.
REPLAY_BATCH_MESSAGES = 1000


def rate_limited_replay(spark: SparkSession, base_dir: str, max_messages: int = REPLAY_BATCH_MESSAGES) -> DataFrame:
    """Replay both landed topics in micro-batches of at most ``max_messages``; id and size per batch."""
    run = new_run_dir(spark, "rate_limited_replay")
    reports = []
    for name in (common.READINGS_TOPIC, common.ALERTS_TOPIC):
        files = f"{run}/{name}/files"
        replay.write_replay_files(common.table(spark, base_dir, name), files, max_messages)
        stream = stream_folder(spark, files, schemas.MESSAGES, max_files_per_trigger=1)
        with _sized(spark, base_dir, name):
            jobs.replay_report_job(stream, f"{run}/{name}/report", f"{run}/{name}/checkpoint")
        report = spark.read.parquet(f"{run}/{name}/report")
        reports.append(report.select(F.lit(name).alias("topic"), "batch_id", "n_rows"))
    return reports[0].unionByName(reports[1])


# Arrival-ordered slices the readings topic is replayed in to expose late data.
LATE_DATA_SLICES = 12
# Slices are not cut into files of fewer messages than this.
LEAST_FILE_ROWS = 5_000
PROGRESS_CONF = "spark.sql.streaming.numRecentProgressUpdates"


def late_data_drop(spark: SparkSession, base_dir: str, slices: int = LATE_DATA_SLICES) -> DataFrame:
    """Replay the readings topic in arrival order, in ``slices`` micro-batches, through the windowed means.

    Readings that arrive after all their windows were emitted are dropped
    without a side output; per micro-batch the report gives the input rows,
    the rows the watermark dropped, the windows emitted and the watermark.
    """
    run = new_run_dir(spark, "late_data_drop")
    files = f"{run}/files"
    landed = common.table(spark, base_dir, common.READINGS_TOPIC)
    per_slice = max(1, -(-landed.count() // slices))
    # A file is decoded by one task, so a large slice is cut into a file for each of many tasks.
    slots = spark.sparkContext.defaultParallelism
    files_per_slice = max(1, min(slots, per_slice // LEAST_FILE_ROWS), per_slice // ROWS_PER_TASK)
    n_files = replay.write_replay_files(landed, files, -(-per_slice // files_per_slice))
    stream = stream_folder(spark, files, schemas.MESSAGES, max_files_per_trigger=max(1, round(n_files / slices)))
    readings = jobs.readings_for_windows(stream)
    # Progress of every batch is read afterwards; a batch has one replay file at least, and one more closes the last windows.
    keep_progress = {PROGRESS_CONF: str(2 * n_files + 10)}
    with _sized(spark, base_dir, common.READINGS_TOPIC), session_settings(spark, keep_progress):
        query = jobs.closed_windows_job(readings, f"{run}/windows", f"{run}/checkpoint", preview_rows=0)
    rows = []
    for progress in query.recentProgress:
        p = json.loads(progress.json) if hasattr(progress, "json") else progress
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
        watermark = p.get("eventTime", {}).get("watermark")
        rows.append((int(p["batchId"]), int(p.get("numInputRows", 0)), int(dropped), watermark))
    report = spark.createDataFrame(
        rows, "batch_id BIGINT, input_rows BIGINT, dropped_by_watermark BIGINT, watermark STRING"
    )
    emitted = sinks.read_output(spark, f"{run}/windows", WINDOW_WITH_BATCH).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("windows_emitted")
    )
    return report.join(emitted, "batch_id", "left").select(
        "batch_id",
        "input_rows",
        "dropped_by_watermark",
        F.coalesce(F.col("windows_emitted"), F.lit(0).cast("bigint")).alias("windows_emitted"),
        F.to_timestamp("watermark").alias("watermark"),
    )
