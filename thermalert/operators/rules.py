"""Rule validation, rule matching and the shape of alerts.

A rule fires for a window when both rounded means lie within all of its
bounds, inclusive.  A missing bound does not constrain; a null mean fails
every bound on its measure.  Every matching rule fires; there is no priority.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalert.operators.joins import MAX_BROADCAST_RULES, broadcast_if_small

BOUND_COLUMNS = ["humidity_min", "humidity_max", "temperature_min", "temperature_max"]
RULE_COLUMNS = ["id", *BOUND_COLUMNS, "code", "message"]
ALERT_COLUMNS = ["window_start", "window_end", "t_avg", "h_avg", "code", "message"]

# Bound value that means "no bound" in the rule file.
NO_BOUND = -999.0
# A bound must be a plain decimal number once trimmed.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# White space around bound text, including no-break and other Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def _bound_value(text: Column) -> Column:
    t = _trimmed(text)
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(value != F.lit(NO_BOUND), value)


def _bound_is_bad(text: Column) -> Column:
    t = _trimmed(text)
    return text.isNotNull() & (t != F.lit("")) & ~t.rlike(DECIMAL_TEXT)


def _with_reason(rules_text: DataFrame) -> DataFrame:
    bad_number = F.lit(False)
    for c in BOUND_COLUMNS:
        bad_number = bad_number | _bound_is_bad(F.col(c))
    h_lo, h_hi = _bound_value(F.col("humidity_min")), _bound_value(F.col("humidity_max"))
    t_lo, t_hi = _bound_value(F.col("temperature_min")), _bound_value(F.col("temperature_max"))
    min_above_max = F.coalesce(h_lo > h_hi, F.lit(False)) | F.coalesce(t_lo > t_hi, F.lit(False))
    reason = F.when(bad_number, F.lit("bad_number")).when(min_above_max, F.lit("min_above_max"))
    return rules_text.withColumn("reason", reason)


def valid_rules(rules_text: DataFrame) -> DataFrame:
    """Validated, distinct rules with numeric bounds (null = no bound) and text codes."""
    return (
        _with_reason(rules_text)
        .where(F.col("reason").isNull())
        .select(
            F.col("id").cast("bigint").alias("id"),
            *[_bound_value(F.col(c)).alias(c) for c in BOUND_COLUMNS],
            F.col("code").cast("string").alias("code"),
            F.col("message"),
        )
        .distinct()
    )


def rule_rejects(rules_text: DataFrame) -> DataFrame:
    """Rules that fail validation, bounds as written, with the first failing reason."""
    return (
        _with_reason(rules_text)
        .where(F.col("reason").isNotNull())
        .select(*RULE_COLUMNS, "reason")
        .distinct()
    )


def _within(mean: Column, lo: Column, hi: Column) -> Column:
    lower = lo.isNull() | (mean.isNotNull() & (mean >= lo))
    upper = hi.isNull() | (mean.isNotNull() & (mean <= hi))
    return lower & upper


def rule_matches(t_avg: Column, h_avg: Column, rules_prefix: str = "") -> Column:
    """Predicate: the rule's four bounds all hold for the two means."""
    p = rules_prefix
    return _within(h_avg, F.col(f"{p}humidity_min"), F.col(f"{p}humidity_max")) & _within(
        t_avg, F.col(f"{p}temperature_min"), F.col(f"{p}temperature_max")
    )


def checked_rules(rules: DataFrame) -> DataFrame:
    """The rule table, marked for broadcast once its size is known to be small."""
    return broadcast_if_small(rules, MAX_BROADCAST_RULES)


def pair_with_rules(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Every window paired with every rule: the input of rule matching."""
    return windows.crossJoin(checked_rules(rules))


def rule_sets(rules: DataFrame) -> DataFrame:
    """Rules grouped by (code, message), each with the list of its bound sets.

    An alert is identified by window, code and message; two rules that share
    both fire one alert.  Matching against the grouped table yields every
    alert once, with no deduplicating shuffle and no stream state.
    """
    return rules.groupBy("code", "message").agg(F.collect_list(F.struct(*BOUND_COLUMNS)).alias("bounds"))


def any_rule_matches(t_avg: Column, h_avg: Column, bounds: Column) -> Column:
    """Predicate: at least one bound set of the array ``bounds`` holds for the two means."""
    return F.exists(
        bounds,
        lambda b: _within(h_avg, b["humidity_min"], b["humidity_max"])
        & _within(t_avg, b["temperature_min"], b["temperature_max"]),
    )


def grouped_checked_rules(rules: DataFrame) -> DataFrame:
    """The grouped rule table, marked for broadcast; for rule tables of a checked size."""
    if rules.count() > MAX_BROADCAST_RULES:
        raise ValueError(f"more than {MAX_BROADCAST_RULES} rules; match them with rule_matcher")
    return F.broadcast(rule_sets(rules))


def _match_sets(windows: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    r = sets.select(
        F.col("code").alias("r_code"), F.col("message").alias("r_message"), F.col("bounds").alias("r_bounds")
    )
    joined = windows.join(r, any_rule_matches(F.col("t_avg"), F.col("h_avg"), F.col("r_bounds")), "inner")
    return joined.select(*columns, F.col("r_code").alias("code"), F.col("r_message").alias("message"))


# The grid in which large rule tables are looked up: lowest value, width and number of cells of each measure.
# Whatever lies beyond belongs to the outermost cells; a missing mean has a cell of its own.
TEMPERATURE_CELLS = (-20.0, 2.0, 40)
HUMIDITY_CELLS = (0.0, 5.0, 20)
NO_MEAN = -1


def _cell(value: Column, cells: tuple[float, float, int]) -> Column:
    low, width, n = cells
    inner = F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor((value - low) / width)))
    return F.when(value.isNotNull(), inner.cast("int"))


def _covered(lo: Column, hi: Column, cells: tuple[float, float, int]) -> Column:
    """All cells in which a value can lie within the bounds."""
    first, last = F.coalesce(_cell(lo, cells), F.lit(0)), F.coalesce(_cell(hi, cells), F.lit(cells[2] - 1))
    unbounded = F.when(lo.isNull() & hi.isNull(), F.array(F.lit(NO_MEAN))).otherwise(F.array().cast("array<int>"))
    return F.concat(F.sequence(first, last), unbounded)


def _match_by_grid(windows: DataFrame, rules: DataFrame, columns: list[str]) -> DataFrame:
    """Alerts by looking up each window's cell among the cells that rules cover."""
    indexed = (
        rules.withColumnsRenamed({c: f"r_{c}" for c in (*BOUND_COLUMNS, "code", "message")})
        .withColumn("t_cell", F.explode(_covered(F.col("r_temperature_min"), F.col("r_temperature_max"), TEMPERATURE_CELLS)))
        .withColumn("h_cell", F.explode(_covered(F.col("r_humidity_min"), F.col("r_humidity_max"), HUMIDITY_CELLS)))
    )
    t_cell = F.coalesce(_cell(F.col("t_avg"), TEMPERATURE_CELLS), F.lit(NO_MEAN))
    h_cell = F.coalesce(_cell(F.col("h_avg"), HUMIDITY_CELLS), F.lit(NO_MEAN))
    candidates = windows.withColumns({"t_cell": t_cell, "h_cell": h_cell}).join(indexed, ["t_cell", "h_cell"])
    matching = candidates.where(rule_matches(F.col("t_avg"), F.col("h_avg"), "r_"))
    return matching.select(*columns, F.col("r_code").alias("code"), F.col("r_message").alias("message")).distinct()


def rule_matcher(
    rules: DataFrame, keys: tuple[str, ...] = (), keep: tuple[str, ...] = (), max_broadcast: int = MAX_BROADCAST_RULES
) -> Callable[[DataFrame], DataFrame]:
    """A function from windows to their alerts: one row per (window, code, message) whose rule fires.

    Up to ``max_broadcast`` rules go to every task, grouped by alert, and the windows stream
    past them; this works on batch and streaming windows alike.  More rules are
    indexed by the cells of a grid over both measures, and windows and rules are
    joined by cell; this is for batches, as an alert that several rules raise is merged after.
    """
    columns = [*keys, *keep, "window_start", "window_end", "t_avg", "h_avg"]
    if rules.count() <= max_broadcast:
        sets = F.broadcast(rule_sets(rules))
        return lambda windows: _match_sets(windows, sets, columns)
    return lambda windows: _match_by_grid(windows, rules, columns)


def match_rules(windows: DataFrame, rules: DataFrame, keys: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Alerts of ``windows`` by ``rules``; see ``rule_matcher``."""
    return rule_matcher(rules, keys, keep)(windows)
