"""Queries compared with plain pandas over the plain-Python decoding."""

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest
from helpers import assert_rows_close, decode_alert, decode_reading, exact_rounded_mean, normalized, rows, window_starts

from thermalert.plans import alerting, messages, sensors

SCALES = ["sf0.001", "odd"]


def _messages(base, name):
    table = pq.read_table(f"{base}/{name}.parquet").to_pylist()
    seen = {}
    for r in table:
        if r["broker_ts"] is not None and r["broker_ts"].tzinfo is not None:
            r["broker_ts"] = r["broker_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        seen.setdefault(r["msg_id"], r)
    return list(seen.values())


def _readings(base):
    out = []
    for m in _messages(base, "sensor_messages"):
        sid, ts, t, h, is_obj = decode_reading(m["value"])
        out.append(dict(m, sensor_id=sid, timestamp=ts, temperature=t, humidity=h, is_object=is_obj))
    return out


def _distinct(readings):
    best = {}
    for r in readings:
        if r["sensor_id"] is None or r["timestamp"] is None:
            continue
        key = (r["sensor_id"], r["timestamp"])
        arrival = (r["broker_ts"], r["kafka_partition"], r["kafka_offset"])
        cur = best.get(key)
        if cur is None or arrival < cur[0]:
            best[key] = (arrival, r, (cur[2] if cur else 0) + 1)
        else:
            best[key] = (cur[0], cur[1], cur[2] + 1)
    return [(k[0], k[1], v[1]["msg_id"], v[1]["temperature"], v[1]["humidity"], v[2]) for k, v in best.items()]


def _fin(x):
    return x is not None and math.isfinite(x)


def _nn(x):
    return x is not None and not math.isnan(x)


@pytest.fixture(scope="module", params=SCALES)
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_readings(spark, base):
    assert rows(messages.distinct_readings(spark, base)) == normalized(_distinct(_readings(base)))


def test_quarantine_and_reasons(spark, base):
    expected = []
    for r in _readings(base):
        v = r["value"]
        if v is None:
            reason = "null_value"
        elif not r["is_object"]:
            reason = "not_json"
        elif r["sensor_id"] is None or r["sensor_id"].strip(" \t\n\r\f\v              　") == "":
            reason = "no_sensor"
        elif r["timestamp"] is None:
            reason = "bad_timestamp"
        elif not _nn(r["temperature"]) and not _nn(r["humidity"]):
            reason = "no_measure"
        else:
            continue
        raw = None if v is None else bytes(v).decode("utf-8", errors="replace")
        expected.append((r["msg_id"], reason, raw))
    assert rows(messages.quarantine_messages(spark, base)) == normalized(expected)


def test_alert_rejects_and_distinct_alerts(spark, base):
    msgs = _messages(base, "alert_messages")
    rejects, groups = [], defaultdict(list)
    for m in msgs:
        s, e, t, h, code, message = decode_alert(m["value"])
        v = m["value"]
        raw = None if v is None else bytes(v).decode("utf-8", errors="replace")
        obj_ok = v is not None and len(v) > 0 and decode_alert(v) != (None,) * 6 or (
            v is not None and len(v) > 0 and _is_object(v)
        )
        if not obj_ok:
            rejects.append((m["msg_id"], "not_json", raw))
        elif s is None or e is None:
            rejects.append((m["msg_id"], "no_window", raw))
        elif (e - s) != dt.timedelta(seconds=60) or int((s - dt.datetime(1970, 1, 1)).total_seconds() * 1e6) % 30_000_000:
            rejects.append((m["msg_id"], "bad_window", raw))
        elif code is None or code.strip() == "":
            rejects.append((m["msg_id"], "no_code", raw))
        elif message is None:
            rejects.append((m["msg_id"], "no_message", raw))
        if s is not None and code is not None and message is not None:
            groups[(s, code, message)].append(((m["broker_ts"], m["kafka_offset"], m["msg_id"]), e, t, h))
    assert rows(messages.alert_message_rejects(spark, base)) == normalized(rejects)
    expected = []
    for (s, code, message), items in groups.items():
        items.sort(key=lambda x: x[0])
        first = items[0]
        expected.append(
            (s, code, message, first[1], first[2], first[3], len(items), items[0][0][0], max(i[0][0] for i in items))
        )
    assert rows(messages.distinct_alerts(spark, base)) == normalized(expected)


def _is_object(v):
    import json

    try:
        return isinstance(json.loads(bytes(v).decode("utf-8")), dict)
    except (UnicodeDecodeError, ValueError):
        return False


def test_duplicate_deliveries_and_partition_stats(spark, base):
    by_value = defaultdict(list)
    for r in _readings(base):
        if r["value"] is not None:
            by_value[bytes(r["value"])].append(r)
    expected = []
    for group in by_value.values():
        if len(group) < 2:
            continue
        group.sort(key=lambda r: (r["broker_ts"], r["kafka_partition"], r["kafka_offset"]))
        f = group[0]
        expected.append((f["msg_id"], len(group), f["broker_ts"], max(r["broker_ts"] for r in group), f["sensor_id"], f["timestamp"]))
    assert rows(messages.duplicate_deliveries(spark, base)) == normalized(expected)


def test_sensor_level_rollups(spark, base):
    readings = _readings(base)
    distinct = pd.DataFrame(
        _distinct(readings), columns=["sensor_id", "timestamp", "msg_id", "temperature", "humidity", "copies"]
    )
    # activity
    acts = defaultdict(lambda: {"msgs": 0, "ts": []})
    for r in readings:
        if r["sensor_id"] is None:
            continue
        acts[r["sensor_id"]]["msgs"] += 1
        if r["timestamp"] is not None:
            acts[r["sensor_id"]]["ts"].append(r["timestamp"])
    exp_act = []
    for sid, a in acts.items():
        ts = a["ts"]
        exp_act.append(
            (sid, a["msgs"], len(set(ts)), min(ts) if ts else None, max(ts) if ts else None, len({t.date() for t in ts}))
        )
    assert rows(sensors.sensor_activity(spark, base)) == normalized(exp_act)
    # hourly stats
    exp_hourly = []
    distinct["hour"] = distinct["timestamp"].apply(lambda t: t.replace(minute=0, second=0, microsecond=0))
    for (sid, hour), g in distinct.groupby(["sensor_id", "hour"]):
        t = [x for x in g["temperature"] if _nn(x)]
        h = [x for x in g["humidity"] if _nn(x)]
        exp_hourly.append(
            (sid, hour.to_pydatetime(), len(g), min(t, default=None), max(t, default=None), sum(t) / len(t) if t else None,
             min(h, default=None), max(h, default=None), sum(h) / len(h) if h else None)
        )
    got = rows(sensors.hourly_sensor_stats(spark, base), digits=6)
    assert got == normalized(exp_hourly, 6)
    # latest
    exp_latest = []
    for sid, g in distinct.groupby("sensor_id"):
        r = g.sort_values("timestamp").iloc[-1]
        exp_latest.append((sid, r["timestamp"].to_pydatetime(), r["msg_id"], r["temperature"], r["humidity"]))
    assert rows(sensors.latest_reading_per_sensor(spark, base)) == normalized(exp_latest)


def test_window_analytics(spark, base):
    readings = [r for r in _readings(base) if r["timestamp"] is not None]
    per_window = defaultdict(list)
    for r in readings:
        for s in window_starts(r["timestamp"]):
            per_window[s].append(r)
    exp_minmax, exp_counts = [], []
    for s, rs in per_window.items():
        t = [r["temperature"] for r in rs if _fin(r["temperature"])]
        h = [r["humidity"] for r in rs if _fin(r["humidity"])]
        e = s + dt.timedelta(seconds=60)
        exp_minmax.append((s, e, min(t, default=None), max(t, default=None), min(h, default=None), max(h, default=None)))
        exp_counts.append((s, e, len(rs), len({r["sensor_id"] for r in rs if r["sensor_id"] is not None}), len(t), len(h)))
    assert rows(alerting.window_min_max(spark, base)) == normalized(exp_minmax)
    assert rows(alerting.window_reading_counts(spark, base)) == normalized(exp_counts)
    # per-sensor window means
    per_sensor = defaultdict(list)
    for r in readings:
        if r["sensor_id"] is not None:
            for s in window_starts(r["timestamp"]):
                per_sensor[(r["sensor_id"], s)].append(r)
    exp = [
        (sid, s, s + dt.timedelta(seconds=60), exact_rounded_mean([r["temperature"] for r in rs]),
         exact_rounded_mean([r["humidity"] for r in rs]))
        for (sid, s), rs in per_sensor.items()
    ]
    assert rows(alerting.sensor_window_averages(spark, base)) == normalized(exp)


def test_alert_rollups_from_window_alerts(spark, base):
    alerts = alerting.window_alerts(spark, base).toPandas()
    windows = alerting.window_averages(spark, base).toPandas()
    exp_codes = []
    for r in windows.itertuples():
        a = alerts[alerts["window_start"] == r.window_start]
        exp_codes.append((r.window_start, r.window_end, _na(r.t_avg), _na(r.h_avg), tuple(sorted(set(a["code"]))), len(a)))
    assert rows(alerting.window_alert_codes(spark, base)) == normalized(exp_codes)
    exp_counts = [
        (code, message, len(g), g["window_start"].min(), g["window_start"].max())
        for (code, message), g in alerts.groupby(["code", "message"])
    ]
    assert rows(alerting.alert_counts_by_code(spark, base)) == normalized(exp_counts)
    exp_episodes = []
    for (code, message), g in alerts.sort_values("window_start").groupby(["code", "message"]):
        run = []
        for r in g.itertuples():
            if run and (r.window_start - run[-1].window_start) != pd.Timedelta(seconds=30):
                exp_episodes.append(_episode(code, message, run))
                run = []
            run.append(r)
        exp_episodes.append(_episode(code, message, run))
    assert rows(alerting.alert_episodes(spark, base)) == normalized(exp_episodes)


def _py(x):
    """Plain Python scalars from pandas/numpy ones."""
    if hasattr(x, "to_pydatetime"):
        return x.to_pydatetime()
    if hasattr(x, "item"):
        return x.item()
    return x


def _na(x):
    """A null mean read back through pandas (NaN) as None."""
    return None if pd.isna(x) else x


def _episode(code, message, run):
    t = [r.t_avg for r in run if not pd.isna(r.t_avg)]
    h = [r.h_avg for r in run if not pd.isna(r.h_avg)]
    return (code, message, run[0].window_start, run[-1].window_end, len(run), max(t, default=None), max(h, default=None))


def test_rule_hit_counts(spark, base):
    pairs = alerting.window_rule_pairs(spark, base).toPandas()

    def ok(mean, lo, hi):
        return (pd.isna(lo) or (not pd.isna(mean) and mean >= lo)) and (pd.isna(hi) or (not pd.isna(mean) and mean <= hi))

    counts = defaultdict(int)
    rules = alerting.load_rules(spark, base).toPandas()
    for r in pairs.itertuples():
        if ok(r.h_avg, r.humidity_min, r.humidity_max) and ok(r.t_avg, r.temperature_min, r.temperature_max):
            counts[(r.id, r.code, r.message, r.humidity_min, r.humidity_max, r.temperature_min, r.temperature_max)] += 1
    expected = []
    for r in rules.itertuples():
        key = (r.id, r.code, r.message, r.humidity_min, r.humidity_max, r.temperature_min, r.temperature_max)
        n = sum(v for k, v in counts.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key)))
        expected.append((*[_na(k) for k in key], n))
    assert rows(alerting.rule_hit_counts(spark, base)) == normalized(expected)


def test_previews_and_rankings(spark, base):
    readings = _readings(base)
    order = sorted(readings, key=lambda r: (r["timestamp"] is not None, r["timestamp"] or dt.datetime.min, r["msg_id"]))
    exp = [(i + 1, r["msg_id"], r["sensor_id"], r["timestamp"], r["temperature"], r["humidity"]) for i, r in enumerate(order[:100])]
    assert rows(messages.earliest_readings(spark, base)) == normalized(exp)
    alerts = []
    for m in _messages(base, "alert_messages"):
        alerts.append((m["msg_id"], *decode_alert(m["value"])))
    alerts.sort(key=lambda a: (a[1] is not None, a[1] or dt.datetime.min, a[2] is not None, a[2] or dt.datetime.min, a[0]))
    exp = [(i + 1, *a) for i, a in enumerate(alerts[:20])]
    assert rows(messages.earliest_alerts(spark, base)) == normalized(exp)
    hourly = sensors.hourly_sensor_stats(spark, base).toPandas()
    peaks = []
    for sid, g in hourly.dropna(subset=["t_avg"]).groupby("sensor_id"):
        peak = g["t_avg"].max()
        peaks.append((sid, peak, g[g["t_avg"] == peak]["hour_start"].min()))
    peaks.sort(key=lambda p: (-p[1], p[0].encode("utf-8")))
    exp = [(i + 1, sid, peak, hour) for i, (sid, peak, hour) in enumerate(peaks[:10])]
    assert rows(sensors.hottest_sensors(spark, base)) == normalized(exp)


def test_reject_summary_shares(spark, base):
    q = messages.quarantine_messages(spark, base).toPandas()
    msgs = {m["msg_id"]: m["broker_ts"].date() for m in _messages(base, "sensor_messages")}
    per_day = defaultdict(int)
    for d in msgs.values():
        per_day[d] += 1
    counts = defaultdict(int)
    for r in q.itertuples():
        counts[(msgs[r.msg_id], r.reason)] += 1
    exp = [(d, reason, n, n / per_day[d]) for (d, reason), n in counts.items()]
    assert rows(messages.message_reject_summary(spark, base)) == normalized(exp)


def test_reconciliation(spark, base):
    pub = messages.distinct_alerts(spark, base).toPandas()
    new = alerting.window_alerts(spark, base).toPandas()
    windows = alerting.window_averages(spark, base).toPandas()
    lo, hi = windows["window_start"].min(), windows["window_start"].max()
    pub_map = {(r.window_start, r.code, r.message): (_na(r.t_avg), _na(r.h_avg)) for r in pub.itertuples()}
    new_map = {(r.window_start, r.code, r.message): (_na(r.t_avg), _na(r.h_avg)) for r in new.itertuples()}
    exp = []
    for key in set(pub_map) | set(new_map):
        if not (lo <= key[0] <= hi):
            continue
        p, n = pub_map.get(key), new_map.get(key)
        status = "published_only" if n is None else "recomputed_only" if p is None else "match" if p == n else "means_differ"
        exp.append((*key, status, *(p or (None, None)), *(n or (None, None))))
    assert rows(messages.alert_reconciliation(spark, base)) == normalized(exp)


def test_statistics(spark, base):
    d = pd.DataFrame(
        _distinct(_readings(base)), columns=["sensor_id", "timestamp", "msg_id", "temperature", "humidity", "copies"]
    )
    fin = d[d["temperature"].apply(_fin)]
    exp = []
    for sid, g in fin.groupby("sensor_id"):
        t = g["temperature"].astype(float)
        if len(t) < 30 or t.std(ddof=0) == 0:
            continue
        mu, sigma = t.mean(), t.std(ddof=0)
        for r in g.itertuples():
            z = (r.temperature - mu) / sigma
            if abs(z) >= 4:
                exp.append((sid, r.timestamp, r.temperature, mu, sigma, z))
    assert_rows_close(rows(sensors.reading_anomaly_scores(spark, base), digits=15), [tuple(map(_py, r)) for r in exp])
    both = d[d["temperature"].apply(_fin) & d["humidity"].apply(_fin)]
    exp = []
    for sid, g in both.groupby("sensor_id"):
        t, h = g["temperature"].astype(float), g["humidity"].astype(float)
        if len(g) < 3 or t.min() == t.max():
            continue
        slope = ((t - t.mean()) * (h - h.mean())).sum() / ((t - t.mean()) ** 2).sum()
        r2 = None if h.min() == h.max() else t.corr(h) ** 2
        exp.append((sid, len(g), slope, h.mean() - slope * t.mean(), r2))
    assert_rows_close(
        rows(sensors.sensor_humidity_regression(spark, base), digits=15), [tuple(map(_py, r)) for r in exp], rel=1e-7
    )
    hourly = fin.assign(hour=fin["timestamp"].dt.floor("h")).groupby("hour")["temperature"].mean()
    pairs = [(hourly[h - pd.Timedelta(hours=1)], m) for h, m in hourly.items() if h - pd.Timedelta(hours=1) in hourly.index]
    x = pd.Series([p[0] for p in pairs])
    y = pd.Series([p[1] for p in pairs])
    got = sensors.hourly_temperature_ar1(spark, base).collect()[0]
    assert got["n_pairs"] == len(pairs)
    if len(pairs) >= 2 and x.min() != x.max():
        b = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
        a = y.mean() - b * x.mean()
        rmse = math.sqrt(((y - a - b * x) ** 2).mean())
        assert (round(got["a"], 6), round(got["b"], 6), round(got["rmse"], 6)) == (round(a, 6), round(b, 6), round(rmse, 6))


def test_approximate_hourly_answers_within_bounds(spark, base):
    d = pd.DataFrame(
        _distinct(_readings(base)), columns=["sensor_id", "timestamp", "msg_id", "temperature", "humidity", "copies"]
    )
    d["hour"] = d["timestamp"].dt.floor("h")
    got = {r["hour_start"]: r for r in sensors.approx_hourly_percentiles(spark, base).collect()}
    for hour, g in d.groupby("hour"):
        r = got[hour.to_pydatetime()]
        for col, prefix in (("temperature", "t"), ("humidity", "h")):
            vals = sorted(v for v in g[col] if _fin(v))
            n = len(vals)
            for q, name in ((0.5, "p50"), (0.95, "p95")):
                value = r[f"{prefix}_{name}"]
                if n == 0:
                    assert value is None
                    continue
                ranks = [i + 1 for i, v in enumerate(vals) if v == value]
                assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
    counts = {r["hour_start"]: r for r in sensors.approx_sensors_per_hour(spark, base).collect()}
    for hour, g in d.groupby("hour"):
        r = counts[hour.to_pydatetime()]
        exact = g["sensor_id"].nunique()
        assert r["n_readings"] == len(g)
        assert abs(r["approx_sensors"] - exact) <= 0.05 * exact + 1e-9 and r["approx_sensors"] >= 1


def test_sensor_health_report(spark, base):
    from thermalert.plans import sensors as sensor_plans

    report = {r["sensor_id"]: r for r in sensor_plans.sensor_health_report(spark, base).collect()}
    readings = _readings(base)
    per = defaultdict(list)
    for r in readings:
        if r["sensor_id"] is not None:
            per[r["sensor_id"]].append(r)
    assert set(report) == set(per)
    distinct = defaultdict(int)
    for sid, ts, *_ in _distinct(readings):
        distinct[sid] += 1
    for sid, msgs in per.items():
        row = report[sid]
        assert row["n_messages"] == len(msgs)
        assert row["n_readings"] == distinct[sid]
        assert row["n_bad_time"] == sum(m["timestamp"] is None for m in msgs)
        delays = [(m["broker_ts"] - m["timestamp"]).total_seconds() for m in msgs if m["timestamp"] is not None]
        assert row["n_late"] == sum(d > 60 for d in delays)
        assert row["n_ahead"] == sum(d < 0 for d in delays)
        assert ("clock_ahead" in row["issues"]) == (row["n_ahead"] > 0)


def test_custom_windows_and_series(spark, base):
    readings = [r for r in _readings(base) if r["timestamp"] is not None]
    groups = defaultdict(list)
    for r in readings:
        for s in window_starts(r["timestamp"], 300, 60):
            groups[s].append(r)
    windows = spark.createDataFrame(
        [
            (s, s + dt.timedelta(seconds=300), exact_rounded_mean([r["temperature"] for r in rs]),
             exact_rounded_mean([r["humidity"] for r in rs]))
            for s, rs in groups.items()
        ],
        "window_start timestamp, window_end timestamp, t_avg double, h_avg double",
    )
    from thermalert.operators import rules as rl

    pairs = windows.crossJoin(alerting.load_rules(spark, base))
    expected = pairs.where(rl.rule_matches(pairs["t_avg"], pairs["h_avg"])).select(*rl.ALERT_COLUMNS).distinct()
    assert rows(alerting.custom_window_alerts(spark, base)) == rows(expected)
    series = alerting.window_series_filled(spark, base)
    means = {r["window_start"]: r for r in alerting.window_averages(spark, base).collect()}
    got = series.collect()
    assert len(got) == 7 * 24 * 120
    for r in got:
        m = means.get(r["window_start"])
        assert r["has_data"] == (m is not None)
        assert (r["t_avg"], r["h_avg"]) == ((m["t_avg"], m["h_avg"]) if m else (None, None))


def test_message_level_checks(spark, base):
    readings = _readings(base)
    exp_bad = []
    for r in readings:
        t, h = r["temperature"], r["humidity"]
        t_bad = t is not None and (math.isnan(t) or t < -40 or t > 85)
        h_bad = h is not None and (math.isnan(h) or h < 0 or h > 100)
        if t_bad or h_bad:
            exp_bad.append((r["msg_id"], r["sensor_id"], r["timestamp"], t, h, t_bad, h_bad))
    assert rows(messages.implausible_readings(spark, base)) == normalized(exp_bad)
    exp_keys = []
    for r in readings:
        if r["msg_key"] is None:
            continue
        key = bytes(r["msg_key"]).decode("utf-8", errors="replace")
        if r["sensor_id"] is None or key != "sensor-" + r["sensor_id"]:
            exp_keys.append((r["msg_id"], key, r["sensor_id"]))
    assert rows(messages.sensor_key_mismatch(spark, base)) == normalized(exp_keys)
    delays = defaultdict(list)
    for r in readings:
        if r["sensor_id"] is not None and r["timestamp"] is not None:
            delays[r["sensor_id"]].append((r["broker_ts"] - r["timestamp"]).total_seconds())
    exp_delay = [
        (sid, len(d), min(d), max(d), sum(d) / len(d), sum(x > 60 for x in d), sum(x < 0 for x in d))
        for sid, d in delays.items()
    ]
    assert_rows_close(rows(sensors.sensor_arrival_delay(spark, base), digits=15), exp_delay)
    pub = defaultdict(list)
    for m in _messages(base, "alert_messages"):
        end = decode_alert(m["value"])[1]
        if end is not None:
            pub[m["broker_ts"].date()].append((m["broker_ts"] - end).total_seconds())
    exp_pub = [(d, len(v), min(v), max(v), sum(v) / len(v), sum(x > 3600 for x in v)) for d, v in pub.items()]
    assert_rows_close(rows(messages.alert_publish_delay(spark, base), digits=15), exp_pub)


def test_daily_and_hour_of_day_profiles_and_trend(spark, base):
    d = pd.DataFrame(
        _distinct(_readings(base)), columns=["sensor_id", "timestamp", "msg_id", "temperature", "humidity", "copies"]
    )
    exp_daily, exp_hod, exp_trend = [], [], []
    for (sid, day), g in d.groupby(["sensor_id", d["timestamp"].dt.date]):
        t = pd.Series([x for x in g["temperature"] if _nn(x)], dtype=float)
        h = pd.Series([x for x in g["humidity"] if _nn(x)], dtype=float)
        exp_daily.append(
            (sid, day, len(g), t.mean() if len(t) else None, t.std() if len(t) > 1 else None,
             h.mean() if len(h) else None, h.std() if len(h) > 1 else None)
        )
    assert_rows_close(rows(sensors.daily_sensor_summary(spark, base), digits=15), [tuple(map(_py, r)) for r in exp_daily], rel=1e-7)
    for (sid, hour), g in d.groupby(["sensor_id", d["timestamp"].dt.hour]):
        t = [x for x in g["temperature"] if _fin(x)]
        h = [x for x in g["humidity"] if _fin(x)]
        exp_hod.append((sid, int(hour), len(g), sum(t) / len(t) if t else None, sum(h) / len(h) if h else None))
    assert_rows_close(rows(sensors.hour_of_day_profile(spark, base), digits=15), exp_hod)
    for sid, g in d.groupby("sensor_id"):
        g = g[g["temperature"].apply(_fin)]
        if len(g) < 3 or g["timestamp"].nunique() < 2:
            continue
        x = (g["timestamp"] - pd.Timestamp("1970-01-01")).dt.total_seconds() / 86400
        y = g["temperature"].astype(float)
        slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
        exp_trend.append((sid, len(g), slope))
    assert_rows_close(rows(sensors.sensor_temperature_trend(spark, base), digits=15), [tuple(map(_py, r)) for r in exp_trend], rel=1e-6, abs_tol=1e-6)


def test_alert_flapping(spark, base):
    episodes = alerting.alert_episodes(spark, base).toPandas()
    episodes["hour"] = episodes["episode_start"].dt.floor("h")
    expected = []
    for (code, message, hour), g in episodes.groupby(["code", "message", "hour"]):
        if len(g) >= 3:
            expected.append(
                (code, message, hour.to_pydatetime(), len(g), int(g["n_windows"].sum()),
                 g["episode_start"].min().to_pydatetime(), g["episode_end"].max().to_pydatetime())
            )
    assert rows(alerting.alert_flapping(spark, base)) == normalized(expected)
