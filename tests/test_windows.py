import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
from helpers import decode_reading, exact_rounded_mean, normalized, rows, window_starts
from pyspark.sql import functions as F

from thermalert.operators import rules as rl
from thermalert.operators import windows as win
from thermalert.plans import alerting

BASE = dt.datetime(2024, 1, 1)


def _readings(spark, data):
    return spark.createDataFrame(
        [(str(s), BASE + dt.timedelta(seconds=t), temp, hum) for s, t, temp, hum in data],
        "sensor_id string, timestamp timestamp, temperature double, humidity double",
    )


# Readings made up for the test: (sensor, second, temperature, humidity).
SIX = [(1, 5, 26.0, 20.0), (2, 25, 28.0, 30.0), (1, 30, 36.0, 70.0), (2, 59, 44.0, 80.0), (1, 60, 42.0, 50.0), (2, 100, 35.0, 50.0)]


def test_sliding_window_means(spark):
    means = win.window_means(_readings(spark, SIX))
    got = rows(means, ["window_start", "t_avg", "h_avg"])
    expected = [(-30, 27.0, 25.0), (0, 33.5, 50.0), (30, 40.7, 66.7), (60, 38.5, 50.0), (90, 35.0, 50.0)]
    assert got == normalized([(BASE + dt.timedelta(seconds=s), t, h) for s, t, h in expected])


def test_rounding_is_exact_and_half_away_from_zero(spark):
    cases = [(30.04, 30.0), (30.05, 30.1), (39.95, 40.0), (40.04, 40.0), (40.05, 40.1), (59.95, 60.0), (-0.25, -0.3)]
    data = [(1, 100 * i, t, None) for i, (t, _) in enumerate(cases)]
    means = win.window_means(_readings(spark, data)).where(F.pmod(F.unix_seconds("window_start"), 60) == 0)
    got = sorted((r["window_start"], r["t_avg"]) for r in means.collect())
    assert [t for _, t in got] == [want for _, want in cases]


def test_each_reading_lands_in_size_over_slide_windows(spark):
    random.seed(3)
    seconds = [random.randint(-10**6, 10**6) for _ in range(200)] + [0, -1, 29, 30, -30, -31]
    df = spark.createDataFrame([(i, BASE + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)], "id int, timestamp timestamp")
    for size, slide in [(60, 30), (300, 60), (90, 60)]:
        got = defaultdict(list)
        for r in win.assign_windows(df, size, slide).collect():
            got[r["id"]].append(r["window_start"])
        for i, s in enumerate(seconds):
            ts = BASE + dt.timedelta(seconds=s)
            assert sorted(got[i]) == sorted(window_starts(ts, size, slide)), (size, slide, s)


def test_window_averages_match_exact_decimal_means(spark, sf001, odd):
    for base in (sf001, odd):
        landed = pq.read_table(f"{base}/sensor_messages.parquet", columns=["msg_id", "value"]).to_pylist()
        decoded = {r["msg_id"]: decode_reading(r["value"]) for r in landed}
        groups = defaultdict(lambda: ([], []))
        for sid, ts, t, h, _ in decoded.values():
            if ts is None:
                continue
            for start in window_starts(ts):
                groups[start][0].append(t)
                groups[start][1].append(h)
        expected = [(s, exact_rounded_mean(ts), exact_rounded_mean(hs)) for s, (ts, hs) in groups.items()]
        got = rows(alerting.window_averages(spark, base), ["window_start", "t_avg", "h_avg"])
        assert got == normalized(expected)


def test_window_alerts_equal_pairs_that_match(spark, sf001):
    pairs = alerting.window_rule_pairs(spark, sf001)
    matching = pairs.where(
        rl.rule_matches(F.col("t_avg"), F.col("h_avg"))
    ).select(*rl.ALERT_COLUMNS).distinct()
    assert rows(alerting.window_alerts(spark, sf001)) == rows(matching)
    n_windows = alerting.window_averages(spark, sf001).count()
    n_rules = alerting.load_rules(spark, sf001).count()
    assert pairs.count() == n_windows * n_rules


def test_pre_1970_windows_floor(spark):
    df = _readings(spark, [(1, 0, 1.0, 1.0)]).withColumn("timestamp", F.lit(dt.datetime(1969, 12, 31, 23, 59, 50)))
    starts = sorted(r["window_start"] for r in win.assign_windows(df).collect())
    assert starts == [dt.datetime(1969, 12, 31, 23, 59, 0), dt.datetime(1969, 12, 31, 23, 59, 30)]
