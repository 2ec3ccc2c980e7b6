"""Notify once when an alert has set in and once when it is over.

Each alert of the rules has an alarm that goes on after several matching
windows in a row and off after as many that don't match.  Where an alarm stands
is kept in the query's state store, so a run of windows may stretch over
micro-batches and restarts.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from thermalert.operators import rules as rl
from thermalert.operators import windows as win
from thermalert.session import ensure_workers_import_package, session_settings
from thermalert.streaming import jobs, sinks

WINDOWS_IN_A_ROW = 3
CHANGES = "code string, message string, window_start timestamp, window_end timestamp, change string, t_avg double, h_avg double"
# Keyed state with a value for each alarm needs this store.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def follow(windows: pd.DataFrame, ringing: bool, run: int) -> tuple[pd.DataFrame, bool, int]:
    """The windows at which an alarm changes, and where it stands after the last one.

    ``run`` counts the latest windows in a row that speak for a change.
    """
    windows = windows.sort_values("window_start")
    changes = []
    for i, matches in enumerate(windows.matches):
        run = run + 1 if matches != ringing else 0
        if run == WINDOWS_IN_A_ROW:
            ringing, run = not ringing, 0
            changes.append((i, "raised" if ringing else "cleared"))
    changed = windows.iloc[[i for i, _ in changes]].assign(change=[change for _, change in changes])
    return changed, ringing, run


class Alarm(StatefulProcessor):
    """The alarm of one code and message."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.standing = handle.getValueState("standing", "ringing boolean, run int")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        standing = self.standing.get() if self.standing.exists() else (False, 0)
        changed, ringing, run = follow(pd.concat(rows), *standing)
        self.standing.update((ringing, run))
        changed = changed[["code", "message", "window_start", "window_end", "change", "t_avg", "h_avg"]]
        # Spark takes no text columns that pandas keeps in Arrow form.
        yield changed.astype({"code": object, "message": object, "change": object})

    def close(self) -> None:
        pass


def alarm_changes(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """The changes of all alarms over a stream of closed windows."""
    # One row for each alert of the rule file, whose size is checked.
    alarms = rl.grouped_checked_rules(rules)
    matches = rl.any_rule_matches(F.col("t_avg"), F.col("h_avg"), F.col("bounds")).alias("matches")
    judged = windows.crossJoin(alarms).select("code", "message", "window_start", "window_end", "t_avg", "h_avg", matches)
    return judged.groupBy("code", "message").transformWithStateInPandas(Alarm(), CHANGES, "Append", "None")


def notification_job(
    messages: DataFrame, rules: DataFrame, output: str, checkpoint: str, publisher: jobs.Publisher | None = None
) -> None:
    """Message stream -> closed windows -> notifications, each written and published once per batch."""
    ensure_workers_import_package(messages.sparkSession)
    windows = win.window_means(jobs.readings_for_windows(messages), distinct_by="msg_id")
    publisher = publisher or jobs.Publisher()

    def notify(batch: DataFrame, batch_id: int) -> None:
        record = F.struct("change", "code", "message", "window_start", "window_end", "t_avg", "h_avg")
        values = batch.select(F.to_json(record, {"timeZone": "UTC"}).alias("value"))
        publisher.publish(values, f"{output} {batch_id}")
        sinks.write_batch(batch, output, batch_id)

    with session_settings(messages.sparkSession, STATE_STORE):
        jobs.drain(alarm_changes(windows, rules), checkpoint, sinks.fan_out([notify]))
