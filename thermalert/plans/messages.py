"""Queries over the landed topics: deduplication, quarantine, delivery and
arrival monitoring, previews and the typed reading files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalert.functions import codec, timeparse
from thermalert.operators import alerts as al
from thermalert.operators import clocks
from thermalert.operators import messages as msg
from thermalert.operators import quality
from thermalert.operators import rules as rl
from thermalert.operators import sensors
from thermalert.operators import windows as win
from thermalert.plans import common
from thermalert.sources.tables import dealt, read_messages, read_table, row_count

ARRIVAL = ("broker_ts", "kafka_partition", "kafka_offset")


def compact_landed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed readings topic with landing replays removed, columns unchanged."""
    return msg.distinct_messages(read_messages(spark, base_dir, common.READINGS_TOPIC))


def distinct_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reading per sensor and event time, earliest arrival kept."""
    n_messages = row_count(spark, base_dir, common.READINGS_TOPIC)
    return sensors.distinct_readings(common.decoded_readings(spark, base_dir, ARRIVAL), n_messages)


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered under two or more message ids (producer retries).

    Payloads are grouped by their SHA-256 digest and length rather than by
    the bytes themselves, so the shuffle moves 40 bytes per message however
    long the payload is.
    """
    m = read_messages(spark, base_dir, common.READINGS_TOPIC).where(F.col("value").isNotNull())
    per_msg = codec.with_reading_fields(m.select("msg_id", *ARRIVAL, "value")).select(
        "msg_id",
        *ARRIVAL,
        F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"),
        F.length("value").alias("_len"),
        "sensor_id",
        "timestamp",
    ).distinct()
    first = F.min_by(F.struct("msg_id", "broker_ts", "sensor_id", "timestamp"), F.struct(*ARRIVAL))
    grouped = per_msg.groupBy("_digest", "_len").agg(
        first.alias("_f"), F.count(F.lit(1)).alias("copies"), F.max("broker_ts").alias("last_broker_ts")
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_f.msg_id").alias("first_msg_id"),
        "copies",
        F.col("_f.broker_ts").alias("first_broker_ts"),
        "last_broker_ts",
        F.col("_f.sensor_id").alias("sensor_id"),
        F.col("_f.timestamp").alias("timestamp"),
    )


def partition_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset coverage per topic partition, exposing lost messages."""
    m = read_messages(spark, base_dir, common.READINGS_TOPIC)
    per_offset = m.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.min("broker_ts").alias("_first"), F.max("broker_ts").alias("_last")
    )
    return per_offset.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.min("_first").alias("first_broker_ts"),
        F.max("_last").alias("last_broker_ts"),
    )


def arrival_rate_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered messages and payload bytes per broker minute and partition."""
    m = read_messages(spark, base_dir, common.READINGS_TOPIC)
    per_msg = m.select(
        "msg_id",
        timeparse.minute_start(F.col("broker_ts")).alias("minute_start"),
        "kafka_partition",
        F.coalesce(F.length("value"), F.lit(0)).cast("bigint").alias("_bytes"),
    ).distinct()
    return per_msg.groupBy("minute_start", "kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("_bytes").alias("n_bytes"),
        F.max("_bytes").alias("max_bytes"),
    )


def quarantine_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading messages that fail validation, with the first failing reason."""
    m = read_messages(spark, base_dir, common.READINGS_TOPIC)
    return quality.quarantined_readings(m).select("msg_id", "reason", "raw")


def message_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages per reason and arrival day, with their share of the day."""
    m = read_messages(spark, base_dir, common.READINGS_TOPIC)
    rejected = quality.quarantined_readings(m, ("broker_ts",)).withColumn(
        "arrival_date", timeparse.utc_date(F.col("broker_ts"))
    )
    per_reason = rejected.groupBy("arrival_date", "reason").agg(F.count(F.lit(1)).alias("n_messages"))
    per_day = (
        m.select("msg_id", timeparse.utc_date(F.col("broker_ts")).alias("arrival_date"))
        .distinct()
        .groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("_day_total"))
    )
    return per_reason.join(per_day, "arrival_date").select(
        "arrival_date", "reason", "n_messages", (F.col("n_messages") / F.col("_day_total")).alias("share")
    )


def alert_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert messages that do not decode into a complete alert, with the reason."""
    return quality.quarantined_alerts(read_messages(spark, base_dir, common.ALERTS_TOPIC))


def implausible_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded readings with a physically implausible temperature or humidity."""
    return quality.implausible(common.decoded_readings(spark, base_dir))


def sensor_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed messages whose key does not name the sensor of their payload."""
    return quality.key_mismatches(read_messages(spark, base_dir, common.READINGS_TOPIC))


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than 10 s behind their sensor's latest earlier-arrived event time."""
    return sensors.late_arrivals(common.decoded_readings(spark, base_dir, ARRIVAL))


def _first_rows(rows: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    top = rows.orderBy(*order).limit(n)
    # The position window sees at most ``n`` rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *columns)


def earliest_readings(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` decoded readings by event time, nulls first."""
    order = [F.col("timestamp").asc_nulls_first(), F.col("msg_id").asc()]
    cols = ["msg_id", "sensor_id", "timestamp", "temperature", "humidity"]
    return _first_rows(common.decoded_readings(spark, base_dir), order, n, cols)


def earliest_alerts(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` decoded alert messages by window, nulls first."""
    order = [
        F.col("window_start").asc_nulls_first(),
        F.col("window_end").asc_nulls_first(),
        F.col("msg_id").asc(),
    ]
    cols = ["msg_id", *msg.ALERT_FIELDS]
    return _first_rows(common.decoded_alerts(spark, base_dir), order, n, cols)


def distinct_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Republished alerts reduced to one per window, code and message."""
    return al.distinct_alerts(common.decoded_alerts(spark, base_dir, ("broker_ts", "kafka_offset")))


def alert_publish_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day, delay from window end to publication of alert messages."""
    a = common.decoded_alerts(spark, base_dir, ("broker_ts",)).where(F.col("window_end").isNotNull())
    delay = timeparse.seconds_between(F.col("broker_ts"), F.col("window_end"))
    return (
        a.select(timeparse.utc_date(F.col("broker_ts")).alias("arrival_date"), delay.alias("_d"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("_d").alias("min_delay"),
            F.max("_d").alias("max_delay"),
            F.avg("_d").alias("avg_delay"),
            F.count(F.when(F.col("_d") > 3600, True)).alias("n_stale"),
        )
    )


def alert_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published alerts against alerts recomputed from the readings."""
    windows = win.window_means(common.decoded_readings(spark, base_dir))
    recomputed = rl.match_rules(windows, common.rules(spark, base_dir))
    return al.reconcile(distinct_alerts(spark, base_dir), recomputed, windows)


def typed_readings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed reading files with normalised ids, rows without id or time dropped,
    repeated uploads merged."""
    r = read_table(spark, base_dir, "sensor_readings")
    cleaned = r.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        quality.normalized_sensor_id(F.col("sensor_id")).alias("sensor_id"), "timestamp", "temperature", "humidity"
    )
    uploads = dealt(cleaned, row_count(spark, base_dir, "sensor_readings"), "sensor_id", "timestamp")
    return uploads.groupBy("sensor_id", "timestamp", "temperature", "humidity").agg(
        F.count(F.lit(1)).alias("n_copies")
    )


def publish_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings encoded in the sensors' wire JSON, one message per row."""
    r = read_table(spark, base_dir, "sensor_readings")
    return r.select(
        codec.encode_reading(F.col("sensor_id"), F.col("timestamp"), F.col("temperature"), F.col("humidity")).alias(
            "value"
        )
    )


def timed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded readings that name a sensor and a time, with their arrival and cleaned ids."""
    decoded = common.decoded_readings(spark, base_dir, ("broker_ts",)).where("sensor_id is not null and timestamp is not null")
    return decoded.withColumn("sensor_id", quality.normalized_sensor_id(F.col("sensor_id")))


def clock_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with times set right where their sensor's clock is off."""
    readings = timed_readings(spark, base_dir)
    return clocks.repair_times(readings, clocks.clock_offsets(readings))
