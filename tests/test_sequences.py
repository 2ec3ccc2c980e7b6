"""Per-sensor sequential operators against plain pandas over the same readings.

Fixed small buckets and adaptive buckets of a few rows force each sequence
across many buckets, so the carries between buckets are exercised.
"""

import math

from helpers import normalized, rows

from thermalert.operators import sensors
from thermalert.plans import common
from thermalert.plans.messages import ARRIVAL


def _readings(spark, base):
    df = sensors.distinct_readings(common.decoded_readings(spark, base, ARRIVAL))
    return df, df.toPandas().sort_values(["sensor_id", "timestamp"]).reset_index(drop=True)


def _seconds(a, b):
    return (a - b).total_seconds()


def test_gaps_sessions_runs_rolling_and_ewma(spark, sf001, odd):
    for base in (sf001, odd):
        df, pdf = _readings(spark, base)
        for bucket, target in ((600, None), (3600, None), (None, 5)):
            kw = {"bucket_seconds": bucket} if bucket else {"target_rows": target}
            exp_gaps, exp_sessions, exp_runs, exp_roll, exp_ewma = [], [], [], [], []
            for sid, g in pdf.groupby("sensor_id", sort=False):
                ts = list(g["timestamp"])
                temps = list(g["temperature"])
                for a, b in zip(ts, ts[1:]):
                    if _seconds(b, a) > 600:
                        exp_gaps.append((sid, a, b, _seconds(b, a)))
                start = 0
                for i in range(1, len(ts) + 1):
                    if i == len(ts) or _seconds(ts[i], ts[i - 1]) > 300:
                        vals = [t for t in temps[start:i] if t is not None and not math.isnan(t)]
                        exp_sessions.append((sid, ts[start], ts[i - 1], i - start, sum(vals) / len(vals) if vals else None))
                        start = i
                valid = [(t, x) for t, x in zip(ts, temps) if x is not None and not math.isnan(x)]
                i = 0
                while i < len(valid):
                    j = i
                    while j + 1 < len(valid) and valid[j + 1][1] == valid[i][1]:
                        j += 1
                    if j - i + 1 >= 10:
                        exp_runs.append((sid, valid[i][0], valid[j][0], j - i + 1, valid[i][1]))
                    i = j + 1
                finite = [(t, x) for t, x in valid if math.isfinite(x)]
                y = None
                for k, (t, x) in enumerate(finite):
                    window = [v for _, v in finite[max(0, k - 5): k + 1]]
                    exp_roll.append((sid, t, x, sum(window) / len(window), len(window)))
                    y = x if y is None else 0.2 * x + 0.8 * y
                    exp_ewma.append((sid, t, x, y))
            assert rows(sensors.gaps(df, **kw)) == normalized(exp_gaps)
            assert rows(sensors.sessions(df, **kw), digits=6) == normalized(exp_sessions, 6)
            assert rows(sensors.stuck_runs(df, **kw)) == normalized(exp_runs)
            assert rows(sensors.rolling_mean(df, **kw), digits=6) == normalized(exp_roll, 6)
        assert rows(sensors.smoothed(df), digits=6) == normalized(exp_ewma, 6)


def test_late_readings(spark, sf001, odd):
    for base in (sf001, odd):
        decoded = common.decoded_readings(spark, base, ARRIVAL)
        pdf = decoded.where("sensor_id is not null and timestamp is not null").toPandas()
        pdf = pdf.sort_values(["sensor_id", *ARRIVAL]).reset_index(drop=True)
        expected = []
        for sid, g in pdf.groupby("sensor_id", sort=False):
            prior = None
            for r in g.itertuples():
                if prior is not None and _seconds(prior, r.timestamp) > 10:
                    expected.append((r.msg_id, sid, r.timestamp, r.broker_ts, prior, _seconds(prior, r.timestamp)))
                prior = r.timestamp if prior is None else max(prior, r.timestamp)
        for kw in ({"bucket_seconds": 600}, {"bucket_seconds": 3600}, {"target_rows": 5}):
            got = rows(sensors.late_arrivals(decoded, **kw))
            assert got == normalized(expected)


def test_hourly_median_is_exact(spark, sf001):
    df, pdf = _readings(spark, sf001)
    pdf["hour"] = pdf["timestamp"].dt.floor("h")
    expected = []
    for hour, g in pdf.groupby("hour"):
        vals = sorted(v for v in g["temperature"] if v is not None and math.isfinite(v))
        n = len(vals)
        med = None if n == 0 else (vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2)
        expected.append((hour.to_pydatetime(), n, med))
    assert rows(sensors.hourly_median(df)) == normalized(expected)


def test_ewma_across_many_arrow_batches(spark, sf001):
    df, pdf = _readings(spark, sf001)
    expected = []
    for sid, g in pdf.groupby("sensor_id", sort=False):
        y = None
        for t, x in zip(g["timestamp"], g["temperature"]):
            if x is None or not math.isfinite(x):
                continue
            y = x if y is None else 0.3 * x + 0.7 * y
            expected.append((sid, t, x, y))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = rows(sensors.smoothed(df, alpha=0.3), digits=6)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == normalized(expected, 6)
