"""Join helpers that only broadcast a side whose size has been checked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest rule table that is shipped whole to every task.
MAX_BROADCAST_RULES = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is an action on ``df``; use this only for inputs that are cheap
    to evaluate twice, such as a rule file.  Larger inputs are left to the
    planner, which shuffles both sides of a join on equal keys and compares all pairs otherwise.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
