"""Which sensors an alert is due to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalert.functions.measures import EXACT_DECIMAL, MEAN_PARTS, added_parts, mean_of_parts, mean_parts
from thermalert.operators import rules as rl
from thermalert.operators import windows as win
from thermalert.operators.quality import normalized_sensor_id
from thermalert.sources.tables import dealt

PARTS = [f"{measure}_{kind}" for measure in "th" for kind in MEAN_PARTS]


def _mean(measure: str, part) -> Column:
    return mean_of_parts(*[part(f"{measure}_{kind}") for kind in MEAN_PARTS])


def _without_own(name: str) -> Column:
    """A window's part less the sensor's own; a sensor without values takes nothing away."""
    rest = F.col(f"all_{name}") - F.coalesce(F.col(name), F.lit(0))
    return rest.cast(EXACT_DECIMAL) if name.endswith("_exact") and "_n_" not in name else rest


def causing_sensors(readings: DataFrame, rules: DataFrame, n_readings: int | None = None) -> DataFrame:
    """One row per alert and sensor without whose readings the alert would not have fired.

    ``t_rest`` and ``h_rest`` are the window's means without the sensor.  Readings are summed per
    window and sensor; the means of a window, with and without each sensor,
    come from these sums, so readings are never compared with one another.  Readings
    without a sensor's name count in the means only.  ``n_readings`` is the size
    of the batch, by which large ones are dealt to tasks.
    """
    sensor = normalized_sensor_id(F.col("sensor_id"))
    named = readings.withColumn("sensor_id", F.when(sensor != "", sensor))
    windowed = win.assign_windows(named).select("window_start", "window_end", "sensor_id", "temperature", "humidity")
    own = dealt(windowed, n_readings, "window_start", "window_end", "sensor_id").groupBy("window_start", "window_end", "sensor_id").agg(
        F.count("*").alias("n_readings"), *mean_parts(F.col("temperature"), "t"), *mean_parts(F.col("humidity"), "h")
    )
    own = dealt(own, n_readings, "window_start")
    whole = own.groupBy("window_start", "window_end").agg(F.sum("n_readings").alias("n_readings"), *added_parts("t"), *added_parts("h"))
    windows = whole.withColumns({"t_avg": _mean("t", F.col), "h_avg": _mean("h", F.col)})
    alerts = rl.match_rules(windows, rules, keep=("n_readings", *PARTS)).withColumnsRenamed({c: f"all_{c}" for c in ("n_readings", *PARTS)})

    is_left = F.col("n_readings") < F.col("all_n_readings")
    rest = alerts.join(own.where("sensor_id is not null").drop("window_end"), "window_start").withColumns(
        {"t_rest": F.when(is_left, _mean("t", _without_own)), "h_rest": F.when(is_left, _mean("h", _without_own))}
    )
    sets = F.broadcast(rl.rule_sets(rules)) if rules.count() <= rl.MAX_BROADCAST_RULES else rl.rule_sets(rules)
    sets = sets.select(F.col("code").alias("r_code"), F.col("message").alias("r_message"), "bounds")
    same_alert = F.col("code").eqNullSafe(F.col("r_code")) & F.col("message").eqNullSafe(F.col("r_message"))
    still_fires = is_left & rl.any_rule_matches(F.col("t_rest"), F.col("h_rest"), F.col("bounds"))
    return rest.join(sets, same_alert).where(~still_fires).select(
        "window_start", "window_end", "code", "message", "sensor_id", "n_readings", "t_avg", "h_avg", "t_rest", "h_rest"
    )
