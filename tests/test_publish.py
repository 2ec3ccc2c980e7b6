import json

from helpers import rows

from thermalert.plans import alerting, messages, publish


def test_batch_alert_job_writes_json_lines(spark, sf001, scratch):
    n = publish.publish_batch_alerts(spark, sf001, path=f"{scratch}/alerts")
    lines = [r[0] for r in spark.read.text(f"{scratch}/alerts").collect()]
    assert n == len(lines) == alerting.alert_job_batch(spark, sf001).count()
    assert all(set(json.loads(line)) <= {"window", "t_avg", "h_avg", "code", "message"} for line in lines)


def test_empty_result_writes_nothing(spark, sf001, scratch):
    import os

    empty = alerting.alert_job_batch(spark, sf001).limit(0)
    assert publish._write_values(empty, f"{scratch}/none", None) == 0
    assert not os.path.exists(f"{scratch}/none")


def test_quarantine_side_output_and_rule_rejects(spark, sf001, scratch):
    valid = publish.quarantine_and_pass(spark, sf001, f"{scratch}/quarantine")
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    assert rows(rejected.select("msg_id", "reason", "raw")) == rows(messages.quarantine_messages(spark, sf001))
    all_ids = spark.read.parquet(f"{sf001}/sensor_messages.parquet").select("msg_id").distinct().count()
    assert valid.count() + rejected.count() == all_ids
    rules = publish.load_rules_with_rejects(spark, sf001, f"{scratch}/rejects")
    assert rows(rules) == rows(alerting.load_rules(spark, sf001))
    assert rows(spark.read.parquet(f"{scratch}/rejects")) == rows(alerting.rule_rejects(spark, sf001))
