"""Jobs between topics with stand-ins for the topic reader and writer, and inspectors with message caps."""

import datetime as dt

import pytest
from helpers import rows
from pyspark.sql import functions as F
from thermalert.plans import alerting, common

CONNECTION = {"bootstrap.servers": "broker.example.org:9092", "kafka.security.protocol": "SSL"}


class StandInReader:
    """Takes a topic reader's options and gives landed records."""

    def __init__(self, records):
        self.records, self.options = records, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.records


class StandInSession:
    def __init__(self, records):
        self.readStream = self.read = StandInReader(records)


@pytest.fixture()
def some_messages(spark, sf001):
    return common.table(spark, sf001, "sensor_messages").dropDuplicates(["msg_id"]).orderBy("msg_id").limit(23).persist()


def as_topic(stream):
    """Landed messages with the columns that a topic has."""
    return stream.select(
        F.col("kafka_partition").alias("partition"), F.col("msg_id").alias("offset"), "topic",
        F.col("broker_ts").alias("timestamp"), F.col("msg_key").alias("key"), "value",
    )


def test_large_rule_tables_match_by_grid(spark, sf001):
    from thermalert.operators import rules as rl

    windows = alerting.window_averages(spark, sf001).persist()
    at = dt.datetime(2025, 3, 3)
    extremes = [(at, at, t, h) for t in (None, -500.0, -20.0, 60.0, 6553.5) for h in (None, -3.0, 0.0, 100.0, 400.0)]
    windows = windows.unionByName(spark.createDataFrame(extremes, windows.schema))
    rules = common.rules(spark, sf001)
    assert rows(rl.rule_matcher(rules, max_broadcast=0)(windows)) == rows(rl.match_rules(windows, rules))
    # Narrow rules of many rooms.
    many = spark.range(150_000).selectExpr(
        "id", "20 + id % 60 as humidity_min", "20.5 + id % 60 as humidity_max", "id % 4000 / 100 as temperature_min",
        "id % 4000 / 100 + 0.01 as temperature_max", "string(id) as code", "'narrow' as message",
    )
    plan = rl.rule_matcher(many)(windows)
    assert "NestedLoop" not in plan._jdf.queryExecution().toString() and "Cartesian" not in plan._jdf.queryExecution().toString()
    few = many.where("temperature_min between 20.9 and 21.4")
    got = plan.where("t_avg between 21 and 21.3")
    assert rows(got) == rows(rl.match_rules(windows.where("t_avg between 21 and 21.3"), few)) != []
