"""Per-sensor and per-hour analytics over deduplicated readings.

All aggregates here are algebraic (count, min, max, sums, co-moments) or
sketch-based, so Spark combines them map-side before the shuffle and a hot
sensor costs no more than its share of partial rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermalert.functions import timeparse
from thermalert.functions.measures import finite, not_nan
from thermalert.operators import ordered
from thermalert.sources.tables import dealt

ARRIVAL_ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]


def distinct_readings(decoded: DataFrame, n_messages: int | None = None) -> DataFrame:
    """One reading per (sensor_id, timestamp): the earliest arrival wins.

    ``decoded`` holds one row per ``msg_id`` with the arrival columns.
    ``copies`` counts the messages that carried the key.  ``n_messages`` is
    the size of the topic, by which large ones are dealt to tasks.
    """
    first = F.min_by(F.struct("msg_id", "temperature", "humidity"), F.struct(*ARRIVAL_ORDER))
    keyed = decoded.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    return (
        dealt(keyed, n_messages, "sensor_id", "timestamp")
        .groupBy("sensor_id", "timestamp")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "sensor_id",
            "timestamp",
            F.col("_first.msg_id").alias("msg_id"),
            F.col("_first.temperature").alias("temperature"),
            F.col("_first.humidity").alias("humidity"),
            "copies",
        )
    )


def hourly_stats(readings: DataFrame) -> DataFrame:
    t, h = not_nan(F.col("temperature")), not_nan(F.col("humidity"))
    return readings.groupBy("sensor_id", timeparse.hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
        F.avg(t).alias("t_avg"),
        F.min(h).alias("h_min"),
        F.max(h).alias("h_max"),
        F.avg(h).alias("h_avg"),
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    t, h = not_nan(F.col("temperature")), not_nan(F.col("humidity"))
    return readings.groupBy("sensor_id", timeparse.utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(t).alias("t_avg"),
        F.stddev_samp(t).alias("t_std"),
        F.avg(h).alias("h_avg"),
        F.stddev_samp(h).alias("h_std"),
    )


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "sensor_id", timeparse.utc_hour_of_day(F.col("timestamp")).alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(finite(F.col("temperature"))).alias("t_avg"),
        F.avg(finite(F.col("humidity"))).alias("h_avg"),
    )


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("timestamp", "msg_id", "temperature", "humidity"), F.col("timestamp"))
    return readings.groupBy("sensor_id").agg(latest.alias("_l")).select(
        "sensor_id",
        F.col("_l.timestamp").alias("timestamp"),
        F.col("_l.msg_id").alias("msg_id"),
        F.col("_l.temperature").alias("temperature"),
        F.col("_l.humidity").alias("humidity"),
    )


def activity(decoded: DataFrame) -> DataFrame:
    """Messages, readings, first and last time and active days per sensor.

    Messages are first combined per (sensor, timestamp), which both counts
    distinct readings and shrinks the input of the per-sensor aggregate.
    """
    per_time = (
        decoded.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("_msgs"))
    )
    return per_time.groupBy("sensor_id").agg(
        F.sum("_msgs").alias("n_messages"),
        F.count("timestamp").alias("n_readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct(timeparse.utc_date(F.col("timestamp"))).alias("active_days"),
    )


def arrival_delay(decoded: DataFrame) -> DataFrame:
    delay = timeparse.seconds_between(F.col("broker_ts"), F.col("timestamp"))
    return (
        decoded.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("_delay", delay)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("_delay").alias("min_delay"),
            F.max("_delay").alias("max_delay"),
            F.avg("_delay").alias("avg_delay"),
            F.count(F.when(F.col("_delay") > 60, True)).alias("n_late"),
            F.count(F.when(F.col("_delay") < 0, True)).alias("n_ahead"),
        )
    )


def hottest(hourly: DataFrame, top: int = 10) -> DataFrame:
    """Sensors ranked by their highest hourly mean temperature, earliest peak hour."""
    peak = F.max_by(
        F.struct(F.col("t_avg").alias("peak"), F.col("hour_start").alias("peak_hour")),
        F.struct(F.col("t_avg"), -F.unix_micros("hour_start")),
    )
    per_sensor = (
        hourly.where(F.col("t_avg").isNotNull())
        .groupBy("sensor_id")
        .agg(peak.alias("_p"))
        .select("sensor_id", F.col("_p.peak").alias("peak"), F.col("_p.peak_hour").alias("peak_hour"))
    )
    order = [F.col("peak").desc(), F.col("sensor_id").asc()]
    leaders = per_sensor.orderBy(*order).limit(top)
    # The ranking window sees at most ``top`` rows.
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sensor_id",
        "peak",
        "peak_hour",
    )


def hourly_distinct_sensors(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    return readings.groupBy(timeparse.hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.greatest(F.approx_count_distinct("sensor_id", relative_error), F.lit(1)).alias("approx_sensors"),
    )


def hourly_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    t, h = finite(F.col("temperature")), finite(F.col("humidity"))
    q = F.array(F.lit(0.5), F.lit(0.95))
    return readings.groupBy(timeparse.hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.percentile_approx(t, q, accuracy).alias("_t"),
        F.percentile_approx(h, q, accuracy).alias("_h"),
    ).select(
        "hour_start",
        F.col("_t")[0].alias("t_p50"),
        F.col("_t")[1].alias("t_p95"),
        F.col("_h")[0].alias("h_p50"),
        F.col("_h")[1].alias("h_p95"),
    )


def hourly_median(readings: DataFrame) -> DataFrame:
    """Exact median temperature per UTC hour.

    ``percentile`` keeps a value-to-count map per group and merges partial
    maps, so memory follows the number of distinct values in an hour, not
    the number of readings.
    """
    t = finite(F.col("temperature"))
    return readings.groupBy(timeparse.hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(t).alias("n_values"),
        F.percentile(t, F.lit(0.5)).alias("t_median"),
    )


def anomaly_scores(readings: DataFrame, threshold: float = 4.0, min_readings: int = 30) -> DataFrame:
    """Readings at least ``threshold`` population standard deviations from their sensor's mean.

    The per-sensor baseline has one row per sensor; adaptive execution
    broadcasts it when its measured size is small and otherwise falls back
    to a skew-split sort-merge join.
    """
    scored = readings.select("sensor_id", "timestamp", finite(F.col("temperature")).alias("temperature")).where(
        F.col("temperature").isNotNull()
    )
    baseline = (
        scored.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("temperature").alias("mu"),
            F.stddev_pop("temperature").alias("sigma"),
        )
        .where((F.col("_n") >= min_readings) & (F.col("sigma") > 0))
        .drop("_n")
    )
    z = (F.col("temperature") - F.col("mu")) / F.col("sigma")
    return (
        scored.join(baseline, "sensor_id")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) >= threshold)
        .select("sensor_id", "timestamp", "temperature", "mu", "sigma", "z")
    )


def humidity_regression(readings: DataFrame) -> DataFrame:
    t, h = finite(F.col("temperature")), finite(F.col("humidity"))
    both = readings.select("sensor_id", t.alias("t"), h.alias("h")).where(
        F.col("t").isNotNull() & F.col("h").isNotNull()
    )
    return (
        both.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("h", "t").alias("slope"),
            F.regr_intercept("h", "t").alias("intercept"),
            F.when(F.min("h") != F.max("h"), F.regr_r2("h", "t")).alias("r2"),
            F.min("t").alias("_tmin"),
            F.max("t").alias("_tmax"),
        )
        .where((F.col("n") >= 3) & (F.col("_tmin") != F.col("_tmax")))
        .select("sensor_id", "n", "slope", "intercept", "r2")
    )


def temperature_trend(readings: DataFrame) -> DataFrame:
    days = F.unix_micros("timestamp") / F.lit(86_400_000_000.0)
    t = finite(F.col("temperature"))
    pts = readings.select("sensor_id", "timestamp", days.alias("x"), t.alias("y")).where(F.col("y").isNotNull())
    return (
        pts.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("y", "x").alias("slope_per_day"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
        )
        .where((F.col("n") >= 3) & (F.col("_first") != F.col("_last")))
        .select("sensor_id", "n", "slope_per_day")
    )


def hourly_ar1(readings: DataFrame) -> DataFrame:
    """Least-squares fit of m(h) = a + b * m(h - 1 hour) on building-wide hourly means."""
    t = finite(F.col("temperature"))
    hourly = (
        readings.select(timeparse.hour_start(F.col("timestamp")).alias("hour"), t.alias("t"))
        .groupBy("hour")
        .agg(F.avg("t").alias("m"))
        .where(F.col("m").isNotNull())
    )
    prev = hourly.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("m").alias("x"))
    pairs = hourly.join(prev, "hour").select("x", F.col("m").alias("y"))
    fit = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_intercept("y", "x").alias("a"),
        F.regr_slope("y", "x").alias("b"),
        F.min("x").alias("_xmin"),
        F.max("x").alias("_xmax"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_xmin") != F.col("_xmax"))
    fit = fit.select("n_pairs", F.when(ok, F.col("a")).alias("a"), F.when(ok, F.col("b")).alias("b"))
    # ``fit`` is one row, so the residual pass pairs every point with it at no risk.
    resid = pairs.crossJoin(F.broadcast(fit)).agg(
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("a") - F.col("b") * F.col("x"), 2))).alias("rmse")
    )
    return fit.crossJoin(resid).select(
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        "a",
        "b",
        F.when(F.col("a").isNotNull(), F.col("rmse")).alias("rmse"),
    )


def gaps(readings: DataFrame, threshold_seconds: float = 600, bucket_seconds: int | None = None, target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Consecutive readings of one sensor more than ``threshold_seconds`` apart."""
    b = ordered.with_bucket(readings.select("sensor_id", "timestamp"), "timestamp", bucket_seconds, target_rows=target_rows)
    prev = ordered.with_previous(b, "sensor_id", ["timestamp"], ["timestamp"])
    gap = timeparse.seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return prev.where(gap > threshold_seconds).select(
        "sensor_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def sessions(readings: DataFrame, gap_seconds: float = 300, bucket_seconds: int | None = None, target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Readings of one sensor grouped while consecutive ones are at most ``gap_seconds`` apart."""
    b = ordered.with_bucket(
        readings.select("sensor_id", "timestamp", not_nan(F.col("temperature")).alias("t")),
        "timestamp",
        bucket_seconds,
        target_rows=target_rows,
    )
    prev = ordered.with_previous(b, "sensor_id", ["timestamp"], ["timestamp"])
    starts = prev.withColumn(
        "_start",
        F.col("prev_timestamp").isNull()
        | (timeparse.seconds_between(F.col("timestamp"), F.col("prev_timestamp")) > gap_seconds),
    )
    labelled = ordered.with_latest_start(starts, "sensor_id", "timestamp", "_start", "session_start")
    return labelled.groupBy("sensor_id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("t").alias("t_avg"),
    ).select("sensor_id", "session_start", "session_end", "n_readings", "t_avg")


def stuck_runs(readings: DataFrame, min_length: int = 10, bucket_seconds: int | None = None, target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Maximal runs of at least ``min_length`` readings of one sensor with the same temperature."""
    valid = readings.select("sensor_id", "timestamp", not_nan(F.col("temperature")).alias("temperature")).where(
        F.col("temperature").isNotNull()
    )
    b = ordered.with_bucket(valid, "timestamp", bucket_seconds, target_rows=target_rows)
    prev = ordered.with_previous(b, "sensor_id", ["timestamp"], ["temperature"])
    changes = prev.withColumn(
        "_start", F.col("prev_temperature").isNull() | (F.col("prev_temperature") != F.col("temperature"))
    )
    labelled = ordered.with_latest_start(changes, "sensor_id", "timestamp", "_start", "run_start")
    return (
        labelled.groupBy("sensor_id", "run_start")
        .agg(
            F.max("timestamp").alias("run_end"),
            F.count(F.lit(1)).alias("n_readings"),
            F.first("temperature").alias("temperature"),
        )
        .where(F.col("n_readings") >= min_length)
        .select("sensor_id", "run_start", "run_end", "n_readings", "temperature")
    )


def rolling_mean(readings: DataFrame, preceding: int = 5, bucket_seconds: int | None = None, target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    valid = readings.select("sensor_id", "timestamp", finite(F.col("temperature")).alias("temperature")).where(
        F.col("temperature").isNotNull()
    )
    b = ordered.with_bucket(valid, "timestamp", bucket_seconds, target_rows=target_rows)
    out = ordered.with_rolling_mean(b, "sensor_id", "timestamp", "temperature", preceding)
    return out.select("sensor_id", "timestamp", "temperature", "rolling_mean", "n_used")


def smoothed(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    valid = readings.select("sensor_id", "timestamp", finite(F.col("temperature")).alias("temperature")).where(
        F.col("temperature").isNotNull()
    )
    return ordered.ewma(valid, "sensor_id", "timestamp", "temperature", alpha)


def late_arrivals(decoded: DataFrame, lateness_seconds: float = 10, bucket_seconds: int | None = None, target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Messages whose event time trails the latest earlier-arrived time of their sensor."""
    msgs = decoded.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "msg_id", "sensor_id", "timestamp", *ARRIVAL_ORDER
    )
    b = ordered.with_bucket(msgs, "broker_ts", bucket_seconds, target_rows=target_rows)
    prior = ordered.with_running_max_before(b, "sensor_id", ARRIVAL_ORDER, "timestamp", "prior_max")
    lag = timeparse.seconds_between(F.col("prior_max"), F.col("timestamp"))
    return prior.where(lag > lateness_seconds).select(
        "msg_id", "sensor_id", "timestamp", "broker_ts", "prior_max", lag.alias("lag_seconds")
    )


def health_report(decoded: DataFrame, readings: DataFrame, runs: DataFrame, implausible_rows: DataFrame) -> DataFrame:
    """One row per sensor combining the checks a maintenance team triages on.

    ``decoded`` holds one row per message with its arrival time, ``readings``
    the deduplicated readings, ``runs`` the frozen runs and
    ``implausible_rows`` the implausible readings.  Every input is reduced to
    one row per sensor before the joins, so the joins move only small tables.
    """
    delay = timeparse.seconds_between(F.col("broker_ts"), F.col("timestamp"))
    per_message = (
        decoded.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("timestamp").isNull(), True)).alias("n_bad_time"),
            F.count(F.when(delay > 60, True)).alias("n_late"),
            F.count(F.when(delay < 0, True)).alias("n_ahead"),
        )
    )
    per_reading = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max("timestamp").alias("last_ts"),
    )
    frozen = runs.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_frozen_runs"), F.max("n_readings").alias("longest_frozen_run")
    )
    odd = implausible_rows.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_implausible")
    )
    joined = per_message.join(per_reading, "sensor_id", "left").join(frozen, "sensor_id", "left").join(
        odd, "sensor_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    report = joined.select(
        "sensor_id",
        "n_messages",
        F.coalesce("n_readings", zero).alias("n_readings"),
        "last_ts",
        "n_bad_time",
        "n_late",
        "n_ahead",
        F.coalesce("n_implausible", zero).alias("n_implausible"),
        F.coalesce("n_frozen_runs", zero).alias("n_frozen_runs"),
        F.coalesce("longest_frozen_run", zero).alias("longest_frozen_run"),
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("n_bad_time") > 0, F.lit("bad_time")),
            F.when(F.col("n_ahead") > 0, F.lit("clock_ahead")),
            F.when(F.col("n_late") > 0, F.lit("late_uploads")),
            F.when(F.col("n_implausible") > 0, F.lit("implausible_values")),
            F.when(F.col("n_frozen_runs") > 0, F.lit("frozen_probe")),
        )
    )
    return report.withColumn("issues", issues)
