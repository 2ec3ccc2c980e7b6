"""How far each sensor reads above or below the others of its building."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalert.functions.measures import rounded_mean
from thermalert.functions.timeparse import hour_start
from thermalert.operators.quality import HUMIDITY_RANGE, TEMPERATURE_RANGE, plausible
from thermalert.session import checkpointed

LEAST_OTHERS = 3


def _median_of_others(place: Column, n: Column) -> Column:
    """Twice the median of a group's values without the row's own.

    ``middle`` has the three values from rank ``n div 2`` on; those at or after the row's own
    place move up by one when it is left out.
    """

    def other(i: int) -> Column:
        return F.get("middle", F.when(F.floor(n / 2) + i < place, i).otherwise(i + 1))

    return F.when(n % 2 == 0, 2 * other(0)).otherwise(other(0) + other(1))


def deviations(hourly: DataFrame, value: str) -> DataFrame:
    """Each hourly mean less the median of the other sensors' in that building, in thousandths; hours with few others are left out."""
    group = ["building", "hour_start"]
    tenths = F.round(F.col(value) * 10).cast("long")
    known = hourly.where(F.col(value).isNotNull()).select(*group, "sensor_id", tenths.alias("own"))
    ranked = known.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("own", "sensor_id")))
    sizes = known.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > LEAST_OTHERS)
    ranked = ranked.join(sizes, group)
    first = F.floor(F.col("n") / 2)
    middle = ranked.groupBy(*group).agg(F.array(*[F.max(F.when(F.col("place") == first + i, F.col("own"))) for i in range(3)]).alias("middle"))
    others = _median_of_others(F.col("place"), F.col("n"))
    return ranked.join(middle, group).select("sensor_id", (100 * F.col("own") - 50 * others).alias("deviation"))


def sensor_offsets(placed: DataFrame) -> DataFrame:
    """Per sensor the number of its deviations and their median, for temperature and humidity."""
    readings = placed.where("building is not null")
    hourly = readings.groupBy("building", hour_start(F.col("timestamp")).alias("hour_start"), "sensor_id").agg(
        rounded_mean(plausible("temperature", TEMPERATURE_RANGE)).alias("t"),
        rounded_mean(plausible("humidity", HUMIDITY_RANGE)).alias("h"),
    )
    # The means are ranked, counted and joined for both measures; readings are placed and averaged once.
    hourly = checkpointed(hourly)
    result = hourly.select("sensor_id").distinct()
    for name in ("t", "h"):
        offsets = deviations(hourly, name).groupBy("sensor_id").agg(
            F.count("*").alias(f"{name}_hours"), (F.median("deviation") / 1000).alias(f"{name}_offset")
        )
        result = result.join(offsets, "sensor_id", "left")
    return result.fillna(0, ["t_hours", "h_hours"])
