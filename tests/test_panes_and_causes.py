import datetime as dt
import random
from collections import defaultdict

import pytest
from helpers import normalized, rows
from pyspark.sql import functions as F

from thermalert.operators import windows as win
from thermalert.operators.causes import causing_sensors
from thermalert.operators.quality import normalized_sensor_id
from thermalert.operators.rules import match_rules
from thermalert.plans import alerting, common

READINGS = "sensor_id string, timestamp timestamp, temperature double, humidity double"


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_panes_give_the_same_means(spark, data_root, table):
    readings = common.decoded_readings(spark, f"{data_root}/{table}").select("sensor_id", "timestamp", "temperature", "humidity")
    at = dt.datetime(2025, 3, 3, 1)
    extreme = [("x", at, 1e15, 1e70), ("x", at, 1e19, -1e300), ("x", at, None, float("nan")), ("y", dt.datetime(1969, 12, 31, 23, 59), 20.05, 40.25)]
    readings = readings.unionByName(spark.createDataFrame(extreme, READINGS))
    assert rows(win.pane_means(readings, (), 300, 60)) == rows(win.window_means(readings, (), 300, 60))
    assert rows(win.pane_means(readings, ("sensor_id",), 120, 30)) == rows(win.window_means(readings, ("sensor_id",), 120, 30))


def test_causing_sensors_by_leaving_each_out(spark, sf001):
    rng = random.Random(5)
    at = dt.datetime(2025, 3, 3)
    data = [
        (rng.choice(["1", " 01", "2", "3", "4", None, " "]), at + dt.timedelta(seconds=rng.randrange(1200)), rng.choice([18.0, 24.5, 35.25, 41.0, None]), rng.choice([10.0, 45.0, 85.5]))
        for _ in range(150)
    ]
    readings, rules = spark.createDataFrame(data, READINGS), common.rules(spark, sf001)
    alerts = match_rules(win.window_means(readings), rules).collect()
    windowed = win.assign_windows(readings.withColumn("sensor_id", normalized_sensor_id(F.col("sensor_id")))).collect()
    sensors, size = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for r in windowed:
        size[r.window_start] += 1
        if r.sensor_id:
            sensors[r.window_start][r.sensor_id] += 1
    left_out = {}
    for sensor in ("1", "2", "3", "4"):
        others = readings.where(~F.coalesce(normalized_sensor_id(F.col("sensor_id")) == sensor, F.lit(False)))
        means = win.window_means(others)
        fires = {(r.window_start, r.code, r.message) for r in match_rules(means, rules).collect()}
        left_out[sensor] = {r.window_start: (r.t_avg, r.h_avg) for r in means.collect()}, fires
    expected = []
    for a in alerts:
        for sensor, n in sensors[a.window_start].items():
            means, fires = left_out[sensor]
            if (a.window_start, a.code, a.message) not in fires:
                rest = means.get(a.window_start, (None, None))
                expected.append((a.window_start, a.window_end, a.code, a.message, sensor, n, a.t_avg, a.h_avg, *rest))
    assert rows(causing_sensors(readings, rules)) == normalized(expected) and len(expected) > 10


def test_causes_of_all_alerts(spark, sf001):
    causes = alerting.alert_causing_sensors(spark, sf001).persist()
    alerts = alerting.window_alerts(spark, sf001)
    assert causes.join(alerts, ["window_start", "code", "message"], "left_anti").count() == 0
    counts = win.assign_windows(common.decoded_readings(spark, sf001)).groupBy("window_start").agg(F.count("*").alias("n"), F.count("sensor_id").alias("named"))
    alone = alerts.join(counts.where("n = 1 and named = 1"), "window_start")
    assert alone.join(causes, ["window_start", "code", "message"], "left_anti").count() == 0 < alone.count()
