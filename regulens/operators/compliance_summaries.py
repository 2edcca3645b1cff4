"""District summaries of facility compliance histories.

All inputs are ``district_members`` rows (one per active facility, district and
program). Counts are grouped aggregates, which combine map-side, so a district
holding a large share of all facilities costs no more than any other.

Top lists use ``row_number() <= k`` over a window; Spark plans that as a
group-limited window that keeps at most ``k`` rows per group in each task
before the shuffle, so the shuffled volume is bounded by groups x k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.compliance import HISTORY_CODES, RECURRING_QUARTERS
from .regional import with_values

TOP_K = 20
SHOWN_K = 10
SHORT_NAME_LENGTH = 30


def _history_members(members: DataFrame) -> DataFrame:
    return members.where(F.col("program").isin(list(HISTORY_CODES)))


def district_recurring(members: DataFrame, regions: DataFrame) -> DataFrame:
    """Per numeric district and program: recurring violators and enrolled facilities.

    A recurring violator has at least three S/V quarters, enrolled or not; the
    facility count is of enrolled facilities. Empty cells are 0.
    """
    counts = _history_members(members).groupBy("state", "district", "program").agg(
        F.count_if(F.coalesce(F.col("quarters") >= RECURRING_QUARTERS, F.lit(False)))
        .alias("violators"),
        F.count_if("enrolled").alias("facilities"))
    grid = with_values(regions, "program", HISTORY_CODES)
    return (grid.join(counts, ["state", "district", "program"], "left")
            .select("state", "district", "program",
                    F.coalesce("violators", F.lit(0)).cast("long").alias("violators"),
                    F.coalesce("facilities", F.lit(0)).cast("long").alias("facilities")))


def recurring_violators(members: DataFrame, regions: DataFrame) -> DataFrame:
    """Recurring violators per district and program, reported as 0 where nothing is enrolled."""
    r = district_recurring(members, regions)
    return r.select("state", "district", "program",
                    F.when(F.col("facilities") == 0, F.lit(0).cast("long"))
                    .otherwise(F.col("violators")).alias("violators"),
                    "facilities")


def recurring_share(members: DataFrame, regions: DataFrame) -> DataFrame:
    """Recurring violators and their percent of enrolled facilities at three levels.

    District rows, state rows (district NULL) and nation rows (state NULL);
    higher levels sum their districts. The percent is -1 with no facilities.
    """
    r = district_recurring(members, regions)
    rolled = (r.groupingSets([["state", "district", "program"], ["state", "program"], ["program"]],
                             "state", "district", "program")
              .agg(F.sum("violators").alias("violators"), F.sum("facilities").alias("facilities"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "district").when(F.col("gid") == 2, "state")
             .otherwise("nation"))
    return rolled.select(
        level.alias("level"), "state", "district", "program",
        F.col("violators").cast("long").alias("violators"),
        F.col("facilities").cast("long").alias("facilities"),
        F.when(F.col("facilities") > 0, F.lit(100.0) * F.col("violators") / F.col("facilities"))
        .otherwise(F.lit(-1.0)).alias("percent"))


def share_of_state(members: DataFrame, regions: DataFrame) -> DataFrame:
    """Split each state's recurring violators into a district's and the rest, per program."""
    r = district_recurring(members, regions)
    total = F.sum("violators").over(Window.partitionBy("state", "program"))
    with_total = r.withColumn("state_total", total)
    in_pct = F.when(F.col("state_total") > 0,
                    F.lit(100.0) * F.col("violators") / F.col("state_total"))
    return with_total.select(
        "state", "district", "program",
        F.col("violators").alias("in_district"),
        (F.col("state_total") - F.col("violators")).cast("long").alias("elsewhere"),
        in_pct.alias("in_percent"),
        (F.lit(100.0) - in_pct).alias("elsewhere_percent"))


def noncompliance_histogram(members: DataFrame) -> DataFrame:
    """Enrolled active facilities per district, program and number of bad quarters."""
    return (_history_members(members).where("enrolled")
            .groupBy("state", "district", "program",
                     F.coalesce("quarters", F.lit(0)).cast("int").alias("quarters"))
            .agg(F.count(F.lit(1)).alias("facilities")))


def _worst_order():
    return [F.col("quarters").desc_nulls_last(), F.col("formal_actions").desc_nulls_last(),
            F.col("registry_id").asc()]


def top_violators(members: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` enrolled facilities per district and program with the most bad quarters.

    Ordered by quarters, then formal actions (both descending, NULLs last),
    then registry id. NULL quarters or actions become 0 after the cut.
    """
    w = Window.partitionBy("state", "district", "program").orderBy(*_worst_order())
    ranked = (_history_members(members).where("enrolled")
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    return ranked.select(
        "state", "district", "program", F.col("rank").cast("int").alias("rank"), "registry_id",
        "name", F.coalesce("quarters", F.lit(0)).cast("int").alias("quarters"),
        F.coalesce("formal_actions", F.lit(0)).cast("int").alias("actions"),
        "url", "lat", "lon")


def worst_facilities(members: DataFrame, k: int = TOP_K) -> DataFrame:
    """Facilities with a bad quarter from each district's top list, at three levels.

    District lists come from :func:`top_violators`; a state's list is the
    union of its districts' lists and the nation's the union of all, so a
    facility in two districts appears twice in its state's list.
    """
    w = Window.partitionBy("state", "district", "program").orderBy(*_worst_order())
    top = (_history_members(members).where("enrolled")
           .withColumn("_rn", F.row_number().over(w))
           .where((F.col("_rn") <= k) & (F.col("quarters") > 0))
           .select("state", "district", "program", "registry_id", "name", "quarters",
                   "formal_actions"))
    levels = (top.select(F.lit("district").alias("level"), "state", "district", "program",
                         "registry_id", "name", "quarters", "formal_actions")
              .unionByName(top.select(F.lit("state").alias("level"), "state",
                                      F.lit(None).cast("string").alias("district"), "program",
                                      "registry_id", "name", "quarters", "formal_actions"))
              .unionByName(top.select(F.lit("nation").alias("level"),
                                      F.lit(None).cast("string").alias("state"),
                                      F.lit(None).cast("string").alias("district"), "program",
                                      "registry_id", "name", "quarters", "formal_actions")))
    pos = Window.partitionBy("level", "state", "district", "program").orderBy(*_worst_order())
    return levels.select(
        "level", "state", "district", "program",
        F.row_number().over(pos).cast("long").alias("position"),
        "registry_id", "name", F.col("quarters").cast("int").alias("quarters"),
        F.coalesce("formal_actions", F.lit(0)).cast("int").alias("actions"))


def top_with_overflow(members: DataFrame, k: int = SHOWN_K,
                      name_length: int = SHORT_NAME_LENGTH) -> DataFrame:
    """First ``k`` facilities with a bad quarter per district and program, and the unshown ties.

    ``more_ties`` counts facilities after position ``k`` whose quarters equal
    the k-th's. It is computed without holding a whole district in one task:
    tie counts come from a grouped count per (district, program, quarters),
    minus the tied rows already shown.
    """
    keys = ["state", "district", "program"]
    bad = _history_members(members).where(F.col("enrolled") & (F.col("quarters") > 0))
    w = Window.partitionBy(*keys).orderBy(*_worst_order())
    shown = bad.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    kth = shown.where(F.col("position") == k).select(*keys, F.col("quarters").alias("kth_quarters"))
    shown_tied = (shown.join(kth, keys).where(F.col("quarters") == F.col("kth_quarters"))
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("shown_tied")))
    per_quarters = bad.groupBy(*keys, "quarters").agg(F.count(F.lit(1)).alias("with_quarters"))
    all_tied = (kth.join(per_quarters, keys).where(F.col("quarters") == F.col("kth_quarters"))
                .select(*keys, "with_quarters"))
    overflow = (all_tied.join(shown_tied, keys)
                .select(*keys, (F.col("with_quarters") - F.col("shown_tied")).alias("more_ties")))
    return (shown.join(overflow, keys, "left")
            .select(*keys, F.col("position").cast("int").alias("position"), "registry_id",
                    F.substring("name", 1, name_length).alias("short_name"),
                    F.col("quarters").cast("int").alias("quarters"),
                    F.coalesce("more_ties", F.lit(0)).cast("long").alias("more_ties")))
