"""Sliding event-time windows and their rounded means.

Windows start at every multiple of ``slide`` seconds since the epoch and
hold readings with ``start <= timestamp < start + size``.  Spark's
``window`` expression expands each reading into its ``size / slide``
windows, so the aggregate shuffles only partial sums per window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalert.functions.measures import MEAN_PARTS, added_parts, finite, mean_of_parts, mean_parts, rounded_mean
from thermalert.sources.tables import dealt

DEFAULT_SIZE_SECONDS = 60
DEFAULT_SLIDE_SECONDS = 30
DEFAULT_WATERMARK = "10 seconds"


def window_expr(ts: str, size_seconds: int, slide_seconds: int):
    return F.window(ts, f"{size_seconds} seconds", f"{slide_seconds} seconds")


def assign_windows(
    readings: DataFrame,
    size_seconds: int = DEFAULT_SIZE_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    ts: str = "timestamp",
) -> DataFrame:
    """One row per (reading, window holding it); readings without a time join none."""
    return (
        readings.where(F.col(ts).isNotNull())
        .withColumn("_w", window_expr(ts, size_seconds, slide_seconds))
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def window_means(
    readings: DataFrame,
    keys: tuple[str, ...] = (),
    size_seconds: int = DEFAULT_SIZE_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    digits: int = 1,
    ts: str = "timestamp",
    keep_window: bool = False,
    distinct_by: str | None = None,
    n_readings: int | None = None,
) -> DataFrame:
    """Rounded mean temperature and humidity per window (and ``keys``).

    Works on a batch or a watermarked stream: grouping uses Spark's window
    expression, so a streaming aggregate in append mode emits each window
    once, when the watermark passes its end.  ``keep_window`` keeps the
    ``window`` struct, which carries the event-time marker that a chained
    streaming aggregate needs.

    ``distinct_by`` names a column whose repeated values are copies of one
    reading (a message id).  Copies are then merged per window first, in an
    aggregate keyed by (window, id) whose state is evicted with the window,
    so in a stream a copy counts once and lateness stays judged per window.

    ``n_readings`` is the size of a batch with ``keys``: a window of one key holds
    few readings, so large batches are dealt to as many tasks as their windows need.
    """
    rows = readings.where(F.col(ts).isNotNull())
    window = window_expr(ts, size_seconds, slide_seconds).alias("window")
    if distinct_by:
        rows = rows.groupBy(window, distinct_by).agg(
            *[F.first(k).alias(k) for k in keys],
            F.first("temperature").alias("temperature"),
            F.first("humidity").alias("humidity"),
        )
        window = F.col("window")
        if keys:
            rows = rows.where(F.col(keys[0]).isNotNull())
    if n_readings:
        windowed = rows.select(*keys, window, "temperature", "humidity")
        rows, window = dealt(windowed, n_readings, *keys, "window"), F.col("window")
    means = (
        rows.groupBy(*keys, window)
        .agg(
            rounded_mean(F.col("temperature"), digits).alias("t_avg"),
            rounded_mean(F.col("humidity"), digits).alias("h_avg"),
        )
    )
    return means.select(
        *keys,
        *(["window"] if keep_window else []),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "t_avg",
        "h_avg",
    )


def pane_means(
    readings: DataFrame, keys: tuple[str, ...], size_seconds: int, slide_seconds: int, digits: int = 1, ts: str = "timestamp"
) -> DataFrame:
    """``window_means`` of a batch for windows that are several slides long.

    Readings are first summed once per pane, the time from one window start to the next;
    each window then adds up its panes.  So no reading is copied into every window
    that holds it.
    """
    if size_seconds % slide_seconds:
        raise ValueError("a window must be a whole number of slides long")
    slide = slide_seconds * 1_000_000
    pane = (F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(slide))).alias("pane")
    rows = readings.where(F.col(ts).isNotNull())
    panes = rows.groupBy(*keys, pane).agg(*mean_parts(F.col("temperature"), "t"), *mean_parts(F.col("humidity"), "h"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(size_seconds // slide_seconds - 1)), lambda i: F.col("pane") - i * slide)
    sums = panes.withColumn("start", F.explode(starts)).groupBy(*keys, "start").agg(*added_parts("t"), *added_parts("h"))
    return sums.select(
        *keys,
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + size_seconds * 1_000_000).alias("window_end"),
        *[mean_of_parts(*[F.col(f"{m}_{kind}") for kind in MEAN_PARTS], digits).alias(f"{m}_avg") for m in "th"],
    )


def window_extremes(windowed: DataFrame) -> DataFrame:
    """Smallest and largest finite measure per window of ``assign_windows`` output."""
    t = finite(F.col("temperature"))
    h = finite(F.col("humidity"))
    return windowed.groupBy("window_start", "window_end").agg(
        F.min(t).alias("t_min"), F.max(t).alias("t_max"), F.min(h).alias("h_min"), F.max(h).alias("h_max")
    )


def window_counts(windowed: DataFrame) -> DataFrame:
    """Readings, sensors and usable measures per window of ``assign_windows`` output.

    Input rows are distinct messages, so counting rows counts messages; the
    only distinct count left is over sensor ids, which Spark pre-aggregates
    per (window, sensor) before the final merge.
    """
    return windowed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.count(finite(F.col("temperature"))).alias("n_temperature"),
        F.count(finite(F.col("humidity"))).alias("n_humidity"),
    )


def closed_before(windows: DataFrame, cutoff_col) -> DataFrame:
    """Windows whose end is at or before ``cutoff_col``."""
    return windows.where(F.col("window_end") <= cutoff_col)
