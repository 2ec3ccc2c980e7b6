"""How far each sensor's clock is off, and readings with repaired times.

A sensor's messages arrive soon after they are sent, so the median of arrival
less event time is what its clock lacks, whatever few messages came late.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND, DAY = 1_000_000, 86_400_000_000
# Clocks further off than this are set right, in microseconds.
TOLERANCE = 60 * SECOND


def clock_offsets(readings: DataFrame) -> DataFrame:
    """``offset_us`` per sensor: the median of ``broker_ts`` less ``timestamp``, of an even number the lesser of the middle two.

    Equal differences are counted first, so the running count over a busy
    sensor's differences goes through far fewer rows than it has readings.
    """
    delay = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")).alias("delay")
    counted = readings.groupBy("sensor_id", delay).agg(F.count("*").alias("n"))
    sensor = Window.partitionBy("sensor_id")
    upto = F.sum("n").over(sensor.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumns({"upto": upto, "total": F.sum("n").over(sensor)})
    return ranked.where("2 * upto >= total").groupBy("sensor_id").agg(F.min("delay").alias("offset_us"))


def repair_times(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Readings with their time set right by their sensor's offset, or by their arrival where that leaves them more than a day off."""
    sent, arrived, offset = F.unix_micros("sent_timestamp"), F.unix_micros("broker_ts"), F.col("offset_us")
    is_off = F.abs(offset) > TOLERANCE
    shifted = sent + F.when(is_off, offset).otherwise(0)
    is_lost = F.abs(shifted - arrived) > DAY
    joined = readings.withColumnRenamed("timestamp", "sent_timestamp").join(offsets, "sensor_id")
    return joined.select(
        "msg_id", "sensor_id",
        F.timestamp_micros(F.when(is_lost, arrived).otherwise(shifted)).alias("timestamp"),
        "sent_timestamp",
        (offset / SECOND).alias("clock_offset"),
        F.when(is_lost, "replaced").when(is_off, "shifted").otherwise("none").alias("repair"),
        "temperature", "humidity",
    )


def clocks_to_set(offsets: DataFrame) -> DataFrame:
    """The sensors whose clocks are off, and by how many seconds."""
    return offsets.where(F.abs("offset_us") > TOLERANCE).select("sensor_id", (F.col("offset_us") / SECOND).alias("clock_offset"))
