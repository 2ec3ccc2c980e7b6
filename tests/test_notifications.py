import random
from collections import defaultdict

import pandas as pd
from helpers import rows
from pyspark.sql import functions as F
from thermalert.operators.rules import any_rule_matches, rule_sets
from thermalert.plans import common, streams
from thermalert.streaming.notifications import follow


def plain_changes(matches: list[bool]) -> list[tuple[int, str]]:
    """Changes of one alarm, judged by the last three windows since its last change."""
    out, since = [], 0
    for i in range(len(matches)):
        ringing = len(out) % 2 == 1
        if i - since >= 2 and all(m != ringing for m in matches[i - 2 : i + 1]):
            out.append((i, "cleared" if ringing else "raised"))
            since = i + 1
    return out


def test_runs_stretch_over_batches():
    rng = random.Random(1)
    for _ in range(50):
        matches = [rng.random() < 0.5 for _ in range(60)]
        windows = pd.DataFrame({"window_start": range(60), "matches": matches})
        cuts = sorted(rng.sample(range(1, 60), 5))
        ringing, run, found = False, 0, []
        for start, end in zip([0, *cuts], [*cuts, 60]):
            changed, ringing, run = follow(windows.iloc[start:end].sample(frac=1, random_state=1), ringing, run)
            found += list(zip(changed.window_start, changed.change))
        assert found == plain_changes(matches)


def expected_changes(windows, rules):
    judged = windows.crossJoin(rule_sets(rules)).withColumn("matches", any_rule_matches(F.col("t_avg"), F.col("h_avg"), F.col("bounds")))
    alarms = defaultdict(list)
    for r in judged.orderBy("window_start").collect():
        alarms[r.code, r.message].append(r)
    return sorted((*alarm, own[i].window_start, change) for alarm, own in alarms.items() for i, change in plain_changes([r.matches for r in own]))


def test_notifications_of_the_whole_topic(spark, sf001):
    got = rows(streams.alert_notifications_stream(spark, sf001), ["code", "message", "window_start", "change"])
    assert got == expected_changes(streams.closed_window_averages(spark, sf001), common.rules(spark, sf001)) and len(got) > 10
