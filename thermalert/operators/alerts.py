"""Analytics over alerts: episodes, codes per window, rule hit counts,
deduplication of republished alerts and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermalert.operators import rules as rl

ALERT_KEY = ["window_start", "code", "message"]


def alert_episodes(alerts: DataFrame, step_seconds: int) -> DataFrame:
    """Consecutive alerting windows of one (code, message) merged into episodes.

    A window whose start is exactly one slide after the previous one
    continues the episode.  Gaps-and-islands: within one rule, windows on
    the slide grid that are consecutive share ``start - rank * step``.  The
    window partitions hold one rule's alerting windows, whose number is
    bounded by the time range, not by the reading volume.
    """
    w = Window.partitionBy("code", "message").orderBy("window_start")
    step_us = step_seconds * 1_000_000
    islands = alerts.withColumn(
        "_island",
        F.unix_micros("window_start") - F.row_number().over(w).cast("long") * F.lit(step_us),
    )
    return islands.groupBy("code", "message", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("n_windows"),
        F.max("t_avg").alias("t_max"),
        F.max("h_avg").alias("h_max"),
    ).drop("_island")


def codes_per_window(windows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every window with the sorted distinct codes that fire and the count of alert rows."""
    per_window = alerts.groupBy("window_start").agg(
        F.array_sort(F.collect_set("code")).alias("codes"), F.count(F.lit(1)).alias("n_rules")
    )
    joined = windows.join(per_window, "window_start", "left")
    return joined.select(
        "window_start",
        "window_end",
        "t_avg",
        "h_avg",
        F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"),
        F.coalesce(F.col("n_rules"), F.lit(0).cast("bigint")).alias("n_rules"),
    )


def hits_per_rule(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, the number of windows it matches, zero included.

    Windows stream past the broadcast rule table; the per-rule counts are
    then joined back to the rules on null-safe equality of all rule columns,
    so rules differing only in a null bound stay apart.
    """
    r = rl.checked_rules(rules).select(*[F.col(c).alias(f"r_{c}") for c in rl.RULE_COLUMNS])
    hits = (
        windows.join(r, rl.rule_matches(F.col("t_avg"), F.col("h_avg"), "r_"), "inner")
        .groupBy(*[f"r_{c}" for c in rl.RULE_COLUMNS])
        .agg(F.count(F.lit(1)).alias("n_windows"))
    )
    cond = None
    for c in rl.RULE_COLUMNS:
        term = rules[c].eqNullSafe(hits[f"r_{c}"])
        cond = term if cond is None else cond & term
    joined = rules.join(hits, cond, "left")
    return joined.select(
        "id",
        "code",
        "message",
        *rl.BOUND_COLUMNS,
        F.coalesce(F.col("n_windows"), F.lit(0).cast("bigint")).alias("n_windows"),
    )


def distinct_alerts(decoded: DataFrame) -> DataFrame:
    """Republished alerts reduced to one row per (window_start, code, message).

    Means and window end come from the earliest arrival by (broker_ts,
    kafka_offset, msg_id).  Every aggregate is partial, so a key
    republished many times is combined before the shuffle.
    """
    arrival = F.struct("broker_ts", "kafka_offset", "msg_id")
    first = F.min_by(F.struct("window_end", "t_avg", "h_avg"), arrival)
    return (
        decoded.where(
            F.col("window_start").isNotNull() & F.col("code").isNotNull() & F.col("message").isNotNull()
        )
        .groupBy(*ALERT_KEY)
        .agg(
            first.alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .select(
            *ALERT_KEY,
            F.col("_first.window_end").alias("window_end"),
            F.col("_first.t_avg").alias("t_avg"),
            F.col("_first.h_avg").alias("h_avg"),
            "copies",
            "first_broker_ts",
            "last_broker_ts",
        )
    )


def reconcile(published: DataFrame, recomputed: DataFrame, windows: DataFrame) -> DataFrame:
    """Compare published and recomputed alerts over the windows the readings cover."""
    scope = windows.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    pub = published.select(*ALERT_KEY, F.col("t_avg").alias("pub_t_avg"), F.col("h_avg").alias("pub_h_avg"), F.lit(True).alias("_pub"))
    new = recomputed.select(*ALERT_KEY, F.col("t_avg").alias("new_t_avg"), F.col("h_avg").alias("new_h_avg"), F.lit(True).alias("_new"))
    both = pub.join(new, ALERT_KEY, "full_outer")
    # The scope is one row; broadcasting it is bounded by construction.
    scoped = both.crossJoin(F.broadcast(scope)).where(F.col("window_start").between(F.col("lo"), F.col("hi")))
    differ = ~F.col("pub_t_avg").eqNullSafe(F.col("new_t_avg")) | ~F.col("pub_h_avg").eqNullSafe(F.col("new_h_avg"))
    status = (
        F.when(F.col("_new").isNull(), F.lit("published_only"))
        .when(F.col("_pub").isNull(), F.lit("recomputed_only"))
        .when(differ, F.lit("means_differ"))
        .otherwise(F.lit("match"))
    )
    return scoped.select(
        *ALERT_KEY, status.alias("status"), "pub_t_avg", "pub_h_avg", "new_t_avg", "new_h_avg"
    )


def flapping(episodes: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Rules whose alerts start and clear at least ``min_episodes`` times within one UTC hour.

    Episodes are counted by the hour of their start; a rule flapping like
    this usually needs wider bounds or a hysteresis band.
    """
    us = F.unix_micros("episode_start")
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
    return (
        episodes.groupBy("code", "message", hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_episodes"),
            F.sum("n_windows").alias("n_windows"),
            F.min("episode_start").alias("first_start"),
            F.max("episode_end").alias("last_end"),
        )
        .where(F.col("n_episodes") >= min_episodes)
    )
