"""One definition per schema used by the jobs."""

from pyspark.sql import types as T

# Decoded sensor reading, as carried in the readings topic.
READINGS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

# A landed message of a topic: the broker envelope plus the raw payload.
MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The rule file as written: bounds are text so that bad numbers can be reported.
RULES_TEXT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("humidity_min", T.StringType()),
        T.StructField("humidity_max", T.StringType()),
        T.StructField("temperature_min", T.StringType()),
        T.StructField("temperature_max", T.StringType()),
        T.StructField("code", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

# A validated rule; a null bound means "no bound".
RULES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("humidity_min", T.DoubleType()),
        T.StructField("humidity_max", T.DoubleType()),
        T.StructField("temperature_min", T.DoubleType()),
        T.StructField("temperature_max", T.DoubleType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# An alert with the window flattened into two columns.
ALERTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("t_avg", T.DoubleType()),
        T.StructField("h_avg", T.DoubleType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# The shared events table, read as a stream of readings.
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERTS.fields]
READING_COLUMNS = [f.name for f in READINGS.fields]
