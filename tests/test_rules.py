from helpers import normalized, rows

from thermalert import schemas
from thermalert.operators import rules as rl

# The four rules the service ships with, as bound text: id, humidity
# min/max, temperature min/max, code, message.
SHIPPED = [
    (1, "0", "40", "-999", "-999", 101, "It's too dry"),
    (2, "60", "100", "-999", "-999", 102, "It's too wet"),
    (3, "-999", "-999", "-300", "30", 103, "It's too cold"),
    (4, "-999", "-999", "40", "300", 104, "It's too hot"),
]

# (t_avg, h_avg) -> codes that fire under the shipped rules.
BOUNDARIES = [
    (35.0, 50.0, []),
    (30.0, 40.0, ["101", "103"]),
    (30.1, 40.1, []),
    (39.9, 59.9, []),
    (40.0, 60.0, ["102", "104"]),
    (-300.0, 0.0, ["101", "103"]),
    (300.0, 100.0, ["102", "104"]),
    (-300.1, -0.1, []),
    (300.1, 100.1, []),
    (None, 20.0, ["101"]),
    (45.0, None, ["104"]),
    (None, None, []),
]


def _rules(spark, data):
    return spark.createDataFrame(data, schemas.RULES_TEXT)


def _windows(spark, means):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    data = [(base + dt.timedelta(seconds=30 * i), base + dt.timedelta(seconds=30 * i + 60), t, h) for i, (t, h) in enumerate(means)]
    return spark.createDataFrame(data, "window_start timestamp, window_end timestamp, t_avg double, h_avg double")


def test_shipped_rules_at_the_boundaries(spark):
    windows = _windows(spark, [(t, h) for t, h, _ in BOUNDARIES])
    alerts = rl.match_rules(windows, rl.valid_rules(_rules(spark, SHIPPED)))
    fired = {}
    for r in alerts.collect():
        fired.setdefault((r["t_avg"], r["h_avg"]), []).append(r["code"])
    for t, h, codes in BOUNDARIES:
        assert sorted(fired.get((t, h), [])) == codes, (t, h)


def test_rule_validation(spark):
    # Rule rows made up for the test: padded numbers, -999.0, blanks,
    # a non-numeric bound, min above max, a repeated row and a comma.
    data = [
        (1, " 0 ", "\t40", "-999.0", None, 301, "Dry, very"),
        (1, " 0 ", "\t40", "-999.0", None, 301, "Dry, very"),
        (2, "", "", "", "", 302, "Always"),
        (3, "n/a", "90", "-999", "-999", 303, "Pending"),
        (4, "40", "20", "-999", "-999", 304, "Reversed"),
        (5, "-999", "-999", "21.5", "22.5", 305, "Band"),
        (6, "10", "10", "-999", "-999", 306, "Equal bounds"),
        (7, " 5.5 ", "-999", "-999", "-999", 307, "Überhitzung"),
    ]
    text = _rules(spark, data)
    valid = rows(rl.valid_rules(text))
    assert valid == normalized(
        [
            (1, 0.0, 40.0, None, None, "301", "Dry, very"),
            (2, None, None, None, None, "302", "Always"),
            (5, None, None, 21.5, 22.5, "305", "Band"),
            (6, 10.0, 10.0, None, None, "306", "Equal bounds"),
            (7, 5.5, None, None, None, "307", "Überhitzung"),
        ]
    )
    rejects = rows(rl.rule_rejects(text), ["id", "reason"])
    assert rejects == [(3, "bad_number"), (4, "min_above_max")]


def test_rule_without_bounds_matches_every_window(spark):
    windows = _windows(spark, [(None, None), (1.0, 2.0), (float("inf"), -5.0)])
    alerts = rl.match_rules(windows, rl.valid_rules(_rules(spark, [(9, "", None, "-999", " ", 900, "all")])))
    assert alerts.count() == 3


def test_shared_code_and_message_fire_once(spark):
    data = [
        (1, "0", "50", "-999", "-999", 1, "same"),
        (2, "10", "60", "-999", "-999", 1, "same"),
        (3, "10", "60", "-999", "-999", 1, "other"),
    ]
    windows = _windows(spark, [(20.0, 30.0)])
    alerts = rl.match_rules(windows, rl.valid_rules(_rules(spark, data)))
    assert sorted((r["code"], r["message"]) for r in alerts.collect()) == [("1", "other"), ("1", "same")]


def test_empty_rule_table(spark):
    windows = _windows(spark, [(20.0, 30.0)])
    empty = _rules(spark, [])
    assert rl.match_rules(windows, rl.valid_rules(empty)).count() == 0
    assert rl.rule_rejects(empty).count() == 0


def test_rules_from_csv(spark, scratch):
    path = f"{scratch}/rules.csv"
    with open(path, "w") as f:
        f.write("id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n")
        f.write('1,0,40,-999,-999,101,"It\'s too dry"\n')
        f.write('2,,,-300,30,103,"Cold, ""really"""\n')
    from thermalert.sources.rules import read_rules_csv

    valid = rows(rl.valid_rules(read_rules_csv(spark, path)))
    assert valid == normalized(
        [(1, 0.0, 40.0, None, None, "101", "It's too dry"), (2, None, None, -300.0, 30.0, "103", 'Cold, "really"')]
    )
