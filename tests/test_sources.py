import datetime as dt
from thermalert.sources.tables import spread


def test_spread_only_for_single_split_tables(spark, sf01, sf001):
    slots = spark.sparkContext.defaultParallelism
    big = spark.read.parquet(f"{sf01}/sensor_messages.parquet")
    assert spread(big).rdd.getNumPartitions() >= min(slots, 2)
    tiny = spark.read.parquet(f"{sf001}/alert_rules.parquet")
    assert spread(tiny) is tiny
