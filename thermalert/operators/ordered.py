"""Per-sensor sequential scans that survive a hot sensor.

Gaps, sessions, frozen runs, rolling means and smoothing walk each sensor's
readings in time order.  A window partitioned by sensor alone would send a
sensor holding a third of all rows to a single task.  Here each sensor's
sequence is cut into time buckets: Spark windows run per (sensor, bucket),
spread over many tasks, and whatever a bucket needs from earlier buckets
(the previous row, a running maximum, the last few values) comes from a
per-bucket summary that holds a handful of rows per bucket.  Bucket widths
adapt per sensor so that a bucket holds about a fixed number of rows; the
summary therefore has roughly one row per that many readings, and only the
summary is ever ordered per sensor.  Smoothing, whose recurrence never
forgets, uses a range-partitioned scan with carries instead.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalert.session import checkpointed, ensure_workers_import_package

# Rows a per-key time bucket should hold when widths are chosen per key.
DEFAULT_TARGET_ROWS = 1_000_000
_B = "_bucket"


def bucket_of(ts: Column, bucket_seconds) -> Column:
    """Index of the epoch-aligned bucket of ``bucket_seconds`` (a number or a column) holding ``ts``."""
    seconds = bucket_seconds if isinstance(bucket_seconds, Column) else F.lit(bucket_seconds)
    size = seconds.cast("long") * F.lit(1_000_000).cast("long")
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, size)) / size).cast("long")


def with_bucket(
    df: DataFrame,
    ts: str,
    bucket_seconds: int | None = None,
    key: str = "sensor_id",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """``df`` with the time bucket of each row, its input checkpointed once.

    With ``bucket_seconds`` every key uses buckets of that width.  Otherwise
    each key gets its own width: its busiest UTC hour is cut into buckets of
    about ``target_rows`` rows (between one second and one hour wide), so a
    key sending a third of all rows is spread over as many tasks as its
    volume needs.  The widths come from a (key, hour) histogram, which is
    small next to the rows.

    The scans below read their input twice (rows and per-bucket summary);
    a reliable checkpoint in the session's checkpoint folder cuts the
    lineage so that upstream work (decoding, deduplication) runs once, and
    keeps the result if an executor is lost.
    """
    base = checkpointed(df)
    if bucket_seconds:
        return base.withColumn(_B, bucket_of(F.col(ts), bucket_seconds))
    peaks = (
        base.groupBy(key, bucket_of(F.col(ts), 3600).alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(key)
        .agg(F.max("_n").alias("_peak"))
    )
    width = F.least(F.lit(3600), F.greatest(F.lit(1), F.floor(F.lit(3600 * target_rows) / F.col("_peak"))))
    widths = peaks.select(key, width.cast("long").alias("_width"))
    bucketed = base.join(widths, key).withColumn(_B, bucket_of(F.col(ts), F.col("_width"))).drop("_width")
    return bucketed


def _in_bucket(key: str, order: list[str]) -> Window:
    return Window.partitionBy(key, _B).orderBy(*order)


def _across_buckets(key: str) -> Window:
    return Window.partitionBy(key).orderBy(_B)


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` in the previous row of the same key.

    ``df`` must carry the bucket column (``with_bucket``) and ``order`` must
    be unique within a key.  The first row of each bucket takes its previous
    row from the summary of earlier buckets.
    """
    w = _in_bucket(key, order)
    local = df.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = df.groupBy(key, _B).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carry = last.select(key, _B, F.lag("_last").over(_across_buckets(key)).alias("_carry"))
    out = local.join(carry, [key, _B], "left")
    for c in cols:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    return out.drop("_rn", "_carry", *[f"_lag_{c}" for c in cols])


def with_running_max_before(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among strictly earlier rows of the same key."""
    w = _in_bucket(key, order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_in", F.max(value).over(w))
    summary = df.groupBy(key, _B).agg(F.max(value).alias("_bmax"))
    carry = summary.select(
        key,
        _B,
        F.max("_bmax")
        .over(_across_buckets(key).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = local.join(carry, [key, _B], "left")
    return joined.withColumn(out, F.greatest("_in", "_carry")).drop("_in", "_carry")


def with_latest_start(df: DataFrame, key: str, ts: str, flag: str, out: str) -> DataFrame:
    """Add ``out``: the time of the latest row at or before this one whose ``flag`` is set.

    Rows are ordered by ``ts`` (unique within a key).  Used to label
    sessions and runs by their first row.
    """
    marked = F.when(F.col(flag), F.col(ts))
    w = _in_bucket(key, [ts]).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_in", F.max(marked).over(w))
    summary = df.groupBy(key, _B).agg(F.max(marked).alias("_bmax"))
    carry = summary.select(
        key,
        _B,
        F.max("_bmax")
        .over(_across_buckets(key).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = local.join(carry, [key, _B], "left")
    return joined.withColumn(out, F.coalesce("_in", "_carry")).drop("_in", "_carry")


def with_rolling_mean(df: DataFrame, key: str, ts: str, value: str, preceding: int) -> DataFrame:
    """Add ``rolling_mean`` and ``n_used`` over the row and up to ``preceding`` rows before it.

    ``value`` must be non-null.  Rows near the start of a bucket borrow the
    missing values from the last ``preceding`` values of earlier buckets;
    since every non-empty bucket holds at least one row, the ``preceding``
    buckets before it always suffice.
    """
    w = _in_bucket(key, [ts])
    local = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key, _B)))
        .withColumn("_sum", F.sum(value).over(w.rowsBetween(-preceding, 0)))
        .withColumn("_cnt", F.count(value).over(w.rowsBetween(-preceding, 0)))
    )
    tails = (
        local.where(F.col("_rn") > F.col("_n") - preceding)
        .groupBy(key, _B)
        .agg(F.array_sort(F.collect_list(F.struct(ts, value))).alias("_tail"))
        .select(key, _B, F.transform("_tail", lambda s: s[value]).alias("_tail"))
    )
    carry = tails.select(
        key,
        _B,
        F.flatten(
            F.collect_list("_tail").over(_across_buckets(key).rowsBetween(-preceding, -1))
        ).alias("_prev"),
    )
    joined = local.join(carry, [key, _B], "left")
    need = F.greatest(F.lit(preceding + 1) - F.col("_rn"), F.lit(0))
    prev = F.coalesce(F.col("_prev"), F.array().cast("array<double>"))
    take = F.least(need, F.size(prev))
    borrowed = F.when(take > 0, F.slice(prev, F.size(prev) - take + 1, take)).otherwise(
        F.array().cast("array<double>")
    )
    extra_sum = F.aggregate(borrowed, F.lit(0.0), lambda acc, x: acc + x)
    n_used = F.col("_cnt") + F.size(borrowed)
    return (
        joined.withColumn("n_used", n_used.cast("int"))
        .withColumn("rolling_mean", (F.col("_sum") + extra_sum) / n_used)
        .drop("_rn", "_n", "_sum", "_cnt", "_prev")
    )


def segmented_ewma(x: np.ndarray, starts: np.ndarray, alpha: float, carry: float | None = None) -> np.ndarray:
    """EWMA that restarts at every ``starts`` row.

    ``carry`` is the mean before the first row, for rows that come before the
    first restart.
    """
    values = x.astype("float64")
    if carry is not None and len(x):
        values[0] = alpha * x[0] + (1.0 - alpha) * carry
    return pd.Series(values).groupby(np.cumsum(starts)).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def ewma_carries(summary: DataFrame, key: str, decay: float) -> DataFrame:
    """The true mean before each part of a key whose rows are spread over several partitions, as ``_carry``.

    ``summary`` has one row per key and partition.  Most keys lie in one partition and
    have nothing to carry, so only those that a partition's edge cuts are
    chained, however many keys there are.
    """

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pid").reset_index(drop=True)
        carries, end = [], None
        for n, last, x0 in zip(pdf["_n"], pdf["_last"], pdf["_x0"]):
            carries.append(end)
            end = last if end is None else last + decay ** int(n) * (end - x0)
        pdf["_carry"] = pd.Series(carries, dtype="float64")
        return pdf[[key, "_pid", "_carry"]]

    parts = summary.withColumn("_parts", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return parts.where(F.col("_parts") > 1).drop("_parts").groupBy(key).applyInPandas(chain, f"{key} string, _pid int, _carry double")


def ewma(df: DataFrame, key: str, ts: str, value: str, alpha: float) -> DataFrame:
    """Exponentially weighted mean per key in ``ts`` order: the first value,
    then ``alpha * x + (1 - alpha) * previous``.

    Rows are range-partitioned on (key, ts), so a hot key is split evenly
    across tasks, and each sorted partition is smoothed in vectorised
    Arrow batches, each key restarting at the partition edge.  A partition
    that continues a key from an earlier partition then adds
    ``(1 - alpha) ** (k + 1) * (C - x0)`` to its k-th row, where ``C`` is
    the true mean at the end of the key's previous partition and ``x0`` the
    key's first value here.  Carries are chained per key over a summary
    holding one row per (key, partition).  Needs the session's checkpoint
    folder (``spark.checkpoint.dir``).
    """
    decay = 1.0 - alpha
    spark = df.sparkSession
    ensure_workers_import_package(spark)
    # Without an explicit count, adaptive execution may merge adjacent small
    # ranges; merged partitions stay in key order.
    ordered_rows = (
        df.select(key, ts, value)
        .repartitionByRange(key, ts)
        .sortWithinPartitions(key, ts)
        .withColumn("_pid", F.spark_partition_id())
    )
    local_schema = f"{key} string, {ts} timestamp, {value} double, _pid int, _local double, _k long, _x0 double"

    def smooth(batches):
        tail_key, tail_pid, tail_y, tail_k, tail_x0 = None, None, None, -1, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            x = pdf[value].to_numpy(dtype="float64")
            new_key = np.empty(len(pdf), dtype=bool)
            new_key[0] = not (keys[0] == tail_key and pdf["_pid"].iat[0] == tail_pid)
            new_key[1:] = keys[1:] != keys[:-1]
            # A batch may continue the previous batch's sequence.
            y = segmented_ewma(x, new_key, alpha, None if new_key[0] else tail_y)
            # Position of each row within its run of one key, and the run's first value;
            # rows before the first key change continue the previous batch's run.
            pos = np.arange(len(pdf), dtype="int64")
            seg_id = np.cumsum(new_key)
            first_idx = np.flatnonzero(new_key)
            run_start = first_idx[np.maximum(seg_id - 1, 0)] if first_idx.size else np.zeros(len(pdf), dtype="int64")
            k = pos - run_start
            x0 = x[run_start]
            cont = seg_id == 0
            if cont.any():
                k = np.where(cont, pos + tail_k + 1, k)
                x0 = np.where(cont, tail_x0, x0)
            out = pdf[[key, ts, value, "_pid"]].copy()
            out["_local"], out["_k"], out["_x0"] = y, k, x0
            tail_key, tail_pid = keys[-1], pdf["_pid"].iat[-1]
            tail_y, tail_k, tail_x0 = float(y[-1]), int(k[-1]), float(x0[-1])
            yield out

    # Partition ids come from sampled range boundaries, which differ between
    # evaluations; a reliable checkpoint fixes one evaluation for both uses
    # below and keeps it if an executor is lost.
    local = checkpointed(ordered_rows.mapInPandas(smooth, local_schema))
    summary = local.groupBy(key, "_pid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("_local", "_k").alias("_last"),
        F.min_by("_x0", "_k").alias("_x0"),
    )
    carry = ewma_carries(summary, key, decay)
    joined = local.join(carry, [key, "_pid"], "left")
    smoothed = F.when(F.col("_carry").isNull(), F.col("_local")).otherwise(
        F.col("_local") + F.pow(F.lit(decay), F.col("_k") + 1) * (F.col("_carry") - F.col("_x0"))
    )
    return joined.select(key, ts, value, smoothed.alias("ewma"))
