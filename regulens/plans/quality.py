"""Run-to-run checks on the summary store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A count is checked only when the previous run had at least this many facilities,
# and flagged when it moved by more than this share of the previous count.
MIN_PREVIOUS = 30
MAX_CHANGE = 0.4
DRIFT_PROGRAMS = ("CAA", "CWA", "RCRA")


def count_drift(previous: DataFrame, current: DataFrame, keys=("state", "district", "program"),
                min_previous: int = MIN_PREVIOUS, max_change: float = MAX_CHANGE) -> DataFrame:
    """Compare facility counts with the previous run's snapshot and flag large moves.

    Both inputs have ``keys`` and ``facilities``. A count missing from the
    current run is 0. Only CAA, CWA and RCRA are checked.
    """
    keys = list(keys)
    prev = previous.where(F.col("program").isin(list(DRIFT_PROGRAMS))) \
        .select(*keys, F.col("facilities").alias("previous"))
    cur = current.select(*keys, F.col("facilities").alias("current"))
    joined = prev.join(cur, keys, "left").withColumn("current", F.coalesce("current", F.lit(0)))
    change = (F.col("current") - F.col("previous")) / F.col("previous")
    return joined.select(
        *keys, "previous", F.col("current").cast("long").alias("current"),
        F.when(F.col("previous") > 0, change).alias("change"),
        ((F.col("previous") >= min_previous) & (F.abs(F.col("current") - F.col("previous"))
                                                > F.lit(max_change) * F.col("previous")))
        .alias("flagged"))
