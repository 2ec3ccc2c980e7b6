"""Where each sensor hung when: the placement register brought into one history, and readings placed by it.

A placement covers the instants from ``valid_from`` up to but not including
``valid_to``; a null bound is open.  Where placements of a sensor overlap, the
one that began last counts, of equal ones that with the greatest id.
"""

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalert.functions.timeparse import utc_date
from thermalert.operators.quality import HUMIDITY_RANGE, TEMPERATURE_RANGE, plausible, trimmed
from thermalert.session import checkpointed, ensure_workers_import_package

PLACEMENT = ["placement_id", "building", "room"]
# Open bounds, in microseconds since the epoch.
BEGINNING, END = -(1 << 63), (1 << 63) - 1
SPANS = "placement_id long, start long, stop long"
# Histories with more spans than this are joined by shuffling, each sensor's readings dealt into so many shares.
MAX_BROADCAST_SPANS = 500_000
SHARES = 32


def clean_building(code: Column) -> Column:
    """A building code in upper case without white space around it; null if nothing is left."""
    text = F.upper(trimmed(code))
    return F.when(text != "", text)


def _bounds(register: DataFrame) -> DataFrame:
    """The register with ``start`` and ``stop`` in microseconds, without placements that cover nothing."""
    start = F.coalesce(F.unix_micros("valid_from"), F.lit(BEGINNING))
    stop = F.coalesce(F.unix_micros("valid_to"), F.lit(END))
    return register.where("sensor_id is not null").withColumns({"start": start, "stop": stop}).where("start < stop")


class _Sweep:
    """Goes through one sensor's placements by start and notes which one counts when."""

    def __init__(self):
        # Placements that may still count, the one that counts first on top.
        self.open: list[tuple[int, int, int]] = []
        self.spans: list[list[int]] = []
        self.now = BEGINNING

    def move_to(self, time: int) -> None:
        while self.open and self.now < time:
            _, order, stop = self.open[0]
            if stop <= self.now:
                heapq.heappop(self.open)
                continue
            until = min(stop, time)
            if self.spans and self.spans[-1][0] == -order and self.spans[-1][2] == self.now:
                self.spans[-1][2] = until
            else:
                self.spans.append([-order, self.now, until])
            self.now = until
        self.now = time

    def add(self, placement: int, start: int, stop: int) -> None:
        self.move_to(start)
        heapq.heappush(self.open, (-start, -placement, stop))


def _spans(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans in which one placement counts, for rows sorted by sensor and start."""
    sensor, sweep = None, _Sweep()
    for rows in parts:
        found = []
        for row in rows.itertuples(index=False):
            if row.sensor_id != sensor:
                sweep.move_to(END)
                found += sweep.spans
                sensor, sweep = row.sensor_id, _Sweep()
            sweep.add(row.placement_id, row.start, row.stop)
            # All but the last span are final.
            found += sweep.spans[:-1]
            sweep.spans = sweep.spans[-1:]
        yield pd.DataFrame(found, columns=["placement_id", "start", "stop"])
    sweep.move_to(END)
    yield pd.DataFrame(sweep.spans, columns=["placement_id", "start", "stop"])


def placement_history(register: DataFrame) -> DataFrame:
    """One row per longest unbroken span in which the same placement counts; a sensor's spans never overlap.

    Placements are read in order of their start, so however many a sensor has,
    only those open at one time are held in memory.  ``placement_id`` identifies a
    placement: repeated rows count once, and rows without it or ``sensor_id`` are left out.
    """
    ensure_workers_import_package(register.sparkSession)
    fields = F.struct("sensor_id", "valid_from", "valid_to", "building", "room")
    register = register.where("placement_id is not null").groupBy("placement_id").agg(F.min(fields).alias("p")).select("placement_id", "p.*")
    rows = _bounds(register).select("sensor_id", "placement_id", "start", "stop")
    order = ["sensor_id", "start", "placement_id"]
    spans = rows.repartition("sensor_id").sortWithinPartitions(*order).mapInPandas(_spans, SPANS)
    placements = register.select("placement_id", "sensor_id", clean_building(F.col("building")).alias("building"), "room")
    return spans.join(placements, "placement_id").select(
        "sensor_id", *PLACEMENT,
        F.timestamp_micros(F.when(F.col("start") != BEGINNING, F.col("start"))).alias("valid_from"),
        F.timestamp_micros(F.when(F.col("stop") != END, F.col("stop"))).alias("valid_to"),
    )


def never_counting(register: DataFrame, history: DataFrame) -> DataFrame:
    """Placements that cover nothing, or only what later ones cover."""
    return register.join(history.select("placement_id").distinct(), "placement_id", "left_anti").select(register.columns)


def place_readings(readings: DataFrame, register: DataFrame, max_broadcast: int = MAX_BROADCAST_SPANS) -> DataFrame:
    """Every reading with ``placement_id``, ``building`` and ``room`` of where its sensor hung at that time, null if nowhere.

    As spans of one sensor never overlap, a reading meets at most one, so the
    number of readings stays.  A history of a checked size goes to every
    task; beyond that each sensor's readings are dealt into shares by time, so one
    busy sensor is spread over many tasks.
    """
    history = checkpointed(placement_history(register))
    spans = history.select(F.col("sensor_id").cast("string").alias("_sensor"), *PLACEMENT, "valid_from", "valid_to")
    ours = F.col("sensor_id") == F.col("_sensor")
    if history.count() <= max_broadcast:
        spans = F.broadcast(spans)
    else:
        readings = readings.withColumn("_share", F.pmod(F.xxhash64("timestamp"), F.lit(SHARES)))
        spans = spans.withColumn("_spans_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
        ours &= F.col("_share") == F.col("_spans_share")
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("timestamp"))
    lasts = F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))
    columns = [c for c in readings.columns if c != "_share"]
    return readings.join(spans, ours & began & lasts, "left").select(*columns, *PLACEMENT)


def climate_report(placed: DataFrame) -> DataFrame:
    """Sensors, readings and measures per day for each room, each building and all buildings.

    Readings are first added up per sensor and room, so the three levels are
    formed from few rows; sensors are counted anew at every level, as one
    may have hung in several rooms.
    """
    t, h = plausible("temperature", TEMPERATURE_RANGE), plausible("humidity", HUMIDITY_RANGE)
    parts = {"n_readings": F.count("*")}
    for name, measure in (("t", t), ("h", h)):
        parts |= {f"{name}_min": F.min(measure), f"{name}_max": F.max(measure), f"{name}_sum": F.sum(measure), f"{name}_n": F.count(measure)}
    per_sensor = placed.where("building is not null").groupBy(utc_date(F.col("timestamp")).alias("day"), "building", "room", "sensor_id")
    per_sensor = per_sensor.agg(*[total.alias(name) for name, total in parts.items()])
    columns = [F.col("day"), F.col("building"), F.col("room")]
    level = F.when(F.grouping("building") == 1, "all").when(F.grouping("room") == 1, "building").otherwise("room")
    measures = []
    for name in "th":
        mean = F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_n"), F.lit(0))
        measures += [F.min(f"{name}_min").alias(f"{name}_min"), F.max(f"{name}_max").alias(f"{name}_max"), mean.alias(f"{name}_avg")]
    totals = [F.count_distinct("sensor_id").alias("n_sensors"), F.sum("n_readings").alias("n_readings")]
    report = per_sensor.groupingSets([columns, columns[:2], columns[:1]], *columns).agg(level.alias("level"), *totals, *measures)
    return report.select("level", "day", "building", "room", "n_sensors", "n_readings", *[f"{m}_{s}" for m in "th" for s in ("min", "max", "avg")])


def overlap_counts(register: DataFrame) -> DataFrame:
    """Per registered sensor its placements and how many pairs of them overlap.

    A running count over starts and ends tells how many placements are open
    when another begins, so pairs are counted without being formed.
    """
    bounds = _bounds(register)
    starts = bounds.select("sensor_id", F.col("start").alias("time"), F.lit(1).alias("change"))
    stops = bounds.select("sensor_id", F.col("stop").alias("time"), F.lit(-1).alias("change"))
    order = Window.partitionBy("sensor_id").orderBy("time", "change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = starts.unionByName(stops).withColumn("open", F.sum("change").over(order))
    overlaps = running.where("change = 1").groupBy("sensor_id").agg(F.sum(F.col("open") - 1).alias("n_overlaps"))
    return register.groupBy("sensor_id").agg(F.count("*").alias("n_placements")).join(overlaps, "sensor_id", "left")


def register_audit(placed: DataFrame, register: DataFrame) -> DataFrame:
    """Every sensor that reports or is registered, with what is wrong about its registration."""
    reporting = placed.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("placement_id").isNull()).alias("n_unplaced"),
        F.max("timestamp").alias("last_reading"),
    )
    registered = overlap_counts(register).withColumn("sensor_id", F.col("sensor_id").cast("string"))
    both = reporting.join(registered, "sensor_id", "full").fillna(0, ["n_readings", "n_unplaced", "n_placements", "n_overlaps"])
    status = (
        F.when(F.col("n_placements") == 0, "unregistered")
        .when(F.col("n_readings") == 0, "silent")
        .when(F.col("n_unplaced") > 0, "misplaced")
        .when(F.col("n_overlaps") > 0, "overlapping")
        .otherwise("ok")
    )
    return both.select("sensor_id", status.alias("status"), "n_placements", "n_overlaps", "n_readings", "n_unplaced", "last_reading")

