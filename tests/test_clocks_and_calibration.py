import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median, median_low

import pytest
from helpers import normalized, rows

from thermalert.operators import calibration, clocks
from thermalert.plans import messages, placements, publish


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_repaired_times(spark, data_root, scratch, table):
    base = f"{data_root}/{table}"
    readings = messages.timed_readings(spark, base).collect()
    delays = defaultdict(list)
    for r in readings:
        delays[r.sensor_id].append(r.broker_ts - r.timestamp)
    offset = {sensor: median_low(own) for sensor, own in delays.items()}
    expected = []
    for r in readings:
        off, repair = offset[r.sensor_id], "none"
        time = r.timestamp
        if abs(off) > dt.timedelta(minutes=1):
            time, repair = time + off, "shifted"
        if abs(time - r.broker_ts) > dt.timedelta(days=1):
            time, repair = r.broker_ts, "replaced"
        expected.append((r.msg_id, r.sensor_id, time, r.timestamp, off / dt.timedelta(seconds=1), repair, r.temperature, r.humidity))
    repaired = publish.repair_clocks(spark, base, f"{scratch}/clocks")
    assert rows(repaired) == normalized(expected) == rows(messages.clock_repair_job(spark, base))
    assert {"none", "shifted"} | ({"replaced"} if table == "odd" else set()) == {e[5] for e in expected}
    off = {s: o / dt.timedelta(seconds=1) for s, o in offset.items() if abs(o) > dt.timedelta(minutes=1)}
    assert {r.sensor_id: r.clock_offset for r in spark.read.parquet(f"{scratch}/clocks").collect()} == off


def test_constant_errors_of_any_size_repair_alike(spark):
    at = dt.datetime(2025, 3, 3, 12)
    repaired = []
    for hours in (1, 2):
        sent = [(i, "7", at + dt.timedelta(minutes=i, hours=hours), 20.0, 40.0, at + dt.timedelta(minutes=i, seconds=2)) for i in range(9)]
        df = spark.createDataFrame(sent, "msg_id long, sensor_id string, timestamp timestamp, temperature double, humidity double, broker_ts timestamp")
        repaired.append(rows(clocks.repair_times(df, clocks.clock_offsets(df)), ["msg_id", "timestamp"]))
    assert repaired[0] == repaired[1]


def plain_offsets(placed):
    values = {"temperature": (-40, 85), "humidity": (0, 100)}
    out = {r.sensor_id: [] for r in placed if r.building}
    for measure, (low, high) in values.items():
        hours = defaultdict(lambda: defaultdict(list))
        for r in placed:
            x = r[measure]
            if r.building and x is not None and low <= x <= high:
                hours[r.building, r.timestamp.replace(minute=0, second=0, microsecond=0)][r.sensor_id].append(Decimal(repr(x)))
        found = defaultdict(list)
        for own in hours.values():
            means = {s: (sum(v) / len(v)).quantize(Decimal("0.1"), ROUND_HALF_UP) for s, v in own.items()}
            for sensor, mean in means.items():
                others = [m for s, m in means.items() if s != sensor]
                if len(others) >= 3:
                    found[sensor].append(mean - median(others))
        for sensor in out:
            out[sensor] += [len(found[sensor]), float(median(found[sensor])) if found[sensor] else None]
    return sorted((s, *v) for s, v in out.items())


def test_offsets_of_made_up_buildings(spark):
    at = dt.datetime(2025, 3, 3)
    rows_ = [
        (str(s), at + dt.timedelta(hours=h, minutes=s), 20 + (s * 7 + h * h) % 5 / 10 + s / 10, float(50 + (s * h) % 9), "B" if s < 4 + h else "C")
        for s in range(9) for h in range(5)
    ]
    rows_ += [("1", at, None, 500.0, "B"), ("lonely", at, 20.0, None, "D"), ("nowhere", at, 20.0, 40.0, None)]
    df = spark.createDataFrame(rows_, "sensor_id string, timestamp timestamp, temperature double, humidity double, building string")
    assert rows(calibration.sensor_offsets(df)) == normalized(plain_offsets(df.collect()))


def test_sensor_calibration(spark, sf001):
    expected = plain_offsets(placements.placed_readings(spark, sf001).collect())
    assert rows(placements.sensor_calibration(spark, sf001)) == normalized(expected)
