"""Queries compared with the DuckDB reference SQL over the same tables."""

import duckdb
import pytest
from helpers import normalized, rows

from thermalert.plans import alerting, messages, streams

TABLES = ["events", "sensor_messages", "sensor_readings", "alert_rules", "alert_messages"]

CASES = {
    "events_window_alerts": alerting.events_window_alerts,
    "load_rules": alerting.load_rules,
    "rule_rejects": alerting.rule_rejects,
    "partition_offset_gaps": messages.partition_offset_gaps,
    "arrival_rate_per_minute": messages.arrival_rate_per_minute,
    "compact_landed_messages": messages.compact_landed_messages,
    "typed_readings_clean": messages.typed_readings_clean,
    "events_closed_window_alerts": streams.events_closed_window_alerts,
}


def duckdb_rows(base: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    result = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return normalized(result)


def test_flagship_counts(spark, data_root):
    assert alerting.events_window_alerts(spark, f"{data_root}/sf0.001").count() == 3389
    assert alerting.events_window_alerts(spark, f"{data_root}/sf0.01").count() == 30199
