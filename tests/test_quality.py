"""Quarantine reasons and plausibility flags on payloads made up for the test."""

from thermalert.operators import quality

CASES = [
    (None, "null_value"),
    (b"\xff\xfe{}", "not_json"),
    (b"ping", "not_json"),
    (b"[]", "not_json"),
    (b'{"sensor_id": " \\u00a0\\t", "timestamp": "2025-03-03 10:00:05", "temperature": 1.0}', "no_sensor"),
    (b'{"timestamp": "2025-03-03 10:00:05", "temperature": 1.0}', "no_sensor"),
    (b'{"sensor_id": 5, "timestamp": "03/03/2025 10:00:05", "temperature": 1.0}', "bad_timestamp"),
    (b'{"sensor_id": 5, "timestamp": "2025-03-03 10:00:05", "temperature": NaN, "humidity": null}', "no_measure"),
    (b'{"sensor_id": 5, "timestamp": "2025-03-03 10:00:05", "temperature": "21.5", "humidity": NaN}', "no_measure"),
    (b'{"sensor_id": 5, "timestamp": "2025-03-03 10:00:05", "temperature": 999.9}', None),
    (b'{"sensor_id": "x", "timestamp": 1741000000, "humidity": 120.0}', None),
]


def _messages(spark):
    data = [(i, None if v is None else bytearray(v), None) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(data, "msg_id bigint, value binary, msg_key binary")


def test_reasons_in_order(spark):
    got = {r["msg_id"]: r["reason"] for r in quality.quarantined_readings(_messages(spark)).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got.get(i) == reason, (i, CASES[i][0])
    passing = {r["msg_id"] for r in quality.passing_readings(_messages(spark)).collect()}
    assert passing == {i for i, (_, reason) in enumerate(CASES) if reason is None}


def test_raw_text_replaces_invalid_bytes(spark):
    raw = {r["msg_id"]: r["raw"] for r in quality.quarantined_readings(_messages(spark)).collect()}
    assert raw[0] is None
    assert raw[1] == "��{}"


def test_implausible_flags(spark):
    readings = spark.createDataFrame(
        [(1, 85.0, 100.0), (2, 85.1, 50.0), (3, float("nan"), None), (4, None, -0.1), (5, -40.0, 0.0)],
        "msg_id bigint, temperature double, humidity double",
    ).selectExpr("msg_id", "'s' as sensor_id", "current_timestamp() as timestamp", "temperature", "humidity")
    flags = {r["msg_id"]: (r["t_bad"], r["h_bad"]) for r in quality.implausible(readings).collect()}
    assert flags == {2: (True, False), 3: (True, False), 4: (False, True)}
