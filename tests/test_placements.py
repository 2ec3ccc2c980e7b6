import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from helpers import normalized, rows

from thermalert.operators import placements as pl
from thermalert.plans import alerting, common, messages, placements, publish

REGISTER = "placement_id long, sensor_id long, building string, room string, valid_from timestamp, valid_to timestamp"
DAY = dt.datetime(2025, 3, 3)
OPEN = (dt.datetime.min, dt.datetime.max)


def random_register(rng, sensors=12, n=150):
    def bound():
        return rng.choice([None, *[DAY + dt.timedelta(hours=rng.randrange(48)) for _ in range(5)]])

    return [(i, rng.randrange(sensors), rng.choice([" bld-1 ", "BLD-1", " ", None]), rng.choice(["1", None]), bound(), bound()) for i in range(n)]


def placement_at(own, time):
    """The placement that counts at a time, by looking at all of them."""
    holding = [p for p in own if (p[4] or OPEN[0]) <= time < (p[5] or OPEN[1])]
    return max(holding, key=lambda p: (p[4] or OPEN[0], p[0]), default=None)


def clean(building):
    return (building or "").strip().upper() or None


@pytest.fixture(scope="module")
def register():
    return random_register(random.Random(6))


def test_history_says_what_all_placements_say(spark, register):
    df = spark.createDataFrame(register + register[:9] + [(999, None, "x", "y", None, None)], REGISTER)
    spans = defaultdict(list)
    for r in pl.placement_history(df).collect():
        spans[r.sensor_id].append(((r.valid_from or OPEN[0]), (r.valid_to or OPEN[1]), r.placement_id, r.building, r.room))
    own = defaultdict(list)
    for p in register:
        own[p[1]].append(p)
    for sensor, placed in own.items():
        history = sorted(spans.pop(sensor, []))
        assert all(a[1] < b[0] or (a[1] == b[0] and a[2] != b[2]) for a, b in zip(history, history[1:]))
        for hour in range(-1, 50):
            time = DAY + dt.timedelta(hours=hour, minutes=30)
            counts = placement_at(placed, time)
            expected = [(counts[0], clean(counts[2]), counts[3])] if counts else []
            assert [span[2:] for span in history if span[0] <= time < span[1]] == expected
    assert not spans
    never = {r.placement_id for r in pl.never_counting(df, pl.placement_history(df)).collect()}
    times = [DAY + dt.timedelta(minutes=30 * i) for i in range(-2, 100)]
    assert never == {999} | {p[0] for p in register} - {c[0] for p in own.values() for t in times if (c := placement_at(p, t))}


@pytest.mark.parametrize("max_broadcast", [10_000, 0])
def test_readings_meet_one_placement_at_most(spark, register, max_broadcast):
    rng = random.Random(7)
    # Half of the readings come from one sensor.
    readings = [(str(rng.choice([3, rng.randrange(14)])), DAY + dt.timedelta(minutes=rng.randrange(2900)), float(i), 5.0) for i in range(600)]
    readings += [(None, DAY, 1.0, 1.0), ("x", None, 1.0, 1.0), ("3", None, 1.0, 1.0)]
    df = spark.createDataFrame(readings, "sensor_id string, timestamp timestamp, temperature double, humidity double")
    expected = []
    for r in readings:
        found = r[1] and placement_at([p for p in register if str(p[1]) == r[0]], r[1])
        expected.append((*r, found[0], clean(found[2]), found[3]) if found else (*r, None, None, None))
    # Without a time only a placement open on both sides would do, and none is taken.
    got = pl.place_readings(df, spark.createDataFrame(register, REGISTER), max_broadcast)
    assert rows(got) == normalized(expected)


def test_many_placements_of_one_sensor(spark):
    many = [(i, 1, "B", "r", DAY + dt.timedelta(seconds=i), None) for i in range(10_000)]
    (row,) = pl.overlap_counts(spark.createDataFrame(many, REGISTER)).collect()
    assert (row.n_placements, row.n_overlaps) == (10_000, 10_000 * 9_999 // 2)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def placed(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    return base, placements.placed_readings(spark, base).collect()


def test_no_reading_is_lost_or_repeated(spark, placed):
    base, found = placed
    assert len(found) == messages.distinct_readings(spark, base).count() + messages.typed_readings_clean(spark, base).count()
    assert sum(r.building is not None for r in found) > 0.5 * len(found)


def test_climate_report(spark, placed):
    base, found = placed
    groups = defaultdict(list)
    for r in found:
        if r.building:
            day = r.timestamp.date()
            for key in ("room", day, r.building, r.room), ("building", day, r.building, None), ("all", day, None, None):
                groups[key].append(r)

    def summary(values, low, high):
        own = [v for v in values if v is not None and low <= v <= high]
        return (min(own), max(own), sum(own) / len(own)) if own else (None, None, None)

    expected = [
        (*key, len({r.sensor_id for r in own}), len(own), *summary([r.temperature for r in own], -40, 85), *summary([r.humidity for r in own], 0, 100))
        for key, own in groups.items()
    ]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in placements.building_climate_report(spark, base).collect()}
    assert got == {r[:4]: pytest.approx(r[4:]) for r in expected} and len(got) > 50


def test_register_audit(spark, placed):
    base, found = placed
    own, placed_at = defaultdict(list), defaultdict(list)
    for r in found:
        own[r.sensor_id].append(r)
    for p in spark.read.parquet(f"{base}/sensor_placements.parquet").collect():
        placed_at[str(p.sensor_id)].append((p.valid_from or OPEN[0], p.valid_to or OPEN[1]))
    expected = []
    for sensor in own.keys() | placed_at.keys():
        spans, readings = placed_at[sensor], own[sensor]
        overlaps = sum(max(a[0], b[0]) < min(a[1], b[1]) for i, a in enumerate(spans) for b in spans[:i])
        unplaced = sum(r.placement_id is None for r in readings)
        checks = [(not spans, "unregistered"), (not readings, "silent"), (unplaced, "misplaced"), (overlaps, "overlapping"), (True, "ok")]
        status = next(name for applies, name in checks if applies)
        expected.append((sensor, status, len(spans), overlaps, len(readings), unplaced, max((r.timestamp for r in readings), default=None)))
    assert rows(placements.sensor_register_audit(spark, base)) == normalized(expected)


def test_buildings_alert_on_their_own_readings(spark, sf001, scratch):
    found = placements.placed_readings(spark, sf001).where("building is not null").persist()
    alerts = placements.building_alert_job(spark, sf001).collect()
    building = alerts[0].building
    alone = alerting.rl.match_rules(alerting.win.window_means(found.where(found.building == building)), common.rules(spark, sf001))
    assert normalized([tuple(a)[1:7] for a in alerts if a.building == building]) == rows(alone)
    value = json.loads(alerts[0].value)
    assert list(value)[:2] == ["building", "window"] and value["building"] == building
    n = publish.publish_building_alerts(spark, sf001, f"{scratch}/unplaced", f"{scratch}/alerts")
    assert n == len(alerts) == spark.read.text(f"{scratch}/alerts").count()
    everything = placements.all_readings(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/unplaced").count() == everything - found.count()


def test_repaired_register(spark, sf001, scratch):
    history = publish.repair_register(spark, sf001, f"{scratch}/never")
    never = {r.placement_id for r in spark.read.parquet(f"{scratch}/never").collect()}
    known = {r.placement_id for r in spark.read.parquet(f"{sf001}/sensor_placements.parquet").collect()}
    assert {r.placement_id for r in history.collect()} == known - never
