"""Checks and statistics over the raw event feeds.

These work per feed and need no regions: lateness of arrivals, duplicate
deliveries, permits with events, approximate distinct counts and quantiles,
and the permit-to-facility crosswalk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import mdy_date, mdy_year
from .events import FEEDS, penalty_amount

LATE_DAYS = 365
# log2 of the HyperLogLog bucket count: relative standard error about 1.04 / 2**(14/2), under 1%.
HLL_LG_K = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000

DATED_FEEDS = ("inspection", "violation", "enforcement")


def dated_rows(df: DataFrame, kind: str) -> DataFrame:
    """Distinct rows of a month/day/year feed with their event date; undated rows dropped."""
    feed = FEEDS[kind]
    cols = list(dict.fromkeys(feed.columns + ("loaded_at",)))
    return (df.select(*cols).distinct()
            .withColumn("event_date", mdy_date(feed.date_column))
            .where(F.col("event_date").isNotNull()))


def late_records(frames: dict[str, DataFrame]) -> DataFrame:
    """How late rows arrive after their event date, per feed table and event year."""
    parts = []
    for kind, df in frames.items():
        rows = dated_rows(df, kind)
        parts.append(rows.select(
            F.lit(FEEDS[kind].table).alias("feed"), F.year("event_date").alias("year"),
            F.datediff(F.to_date("loaded_at"), F.col("event_date")).alias("lag_days")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("feed", "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag_days") > LATE_DAYS).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days"))
            .select("feed", "year", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_lag_days"))


def duplicate_rows(df: DataFrame, feed: str) -> DataFrame:
    """Per load date, extra copies of exactly repeated rows and the number of repeated sets.

    Grouping on every column treats NULLs as equal, which is what a repeated
    delivery looks like. Copies share ``loaded_at``, so each set has one date.
    """
    sets = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1))
    return (sets.groupBy(F.lit(feed).alias("feed"), F.to_date("loaded_at").alias("load_date"))
            .agg(F.sum(F.col("_copies") - 1).cast("long").alias("extra_rows"),
                 F.count(F.lit(1)).alias("distinct_sets")))


def registry_events(frames: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Dated events of registered facilities, by permit, with the facility's state.

    Columns: state, program, event_type, year, source_id. Repeated rows stay.

    Most rows differ in their permit, so combining them before the join would
    hold nearly all of a task's rows in memory and save little. The join keeps
    only its share of the registry's ids and states in memory and streams the
    events past it, even those of a facility holding a third of all rows.
    """
    states = registry.select("registry_id", F.col("fac_state").alias("state")).hint("shuffle_hash")
    parts = []
    for kind, df in frames.items():
        feed = FEEDS[kind]
        parts.append(df.select("registry_id", "program", "source_id",
                               F.lit(feed.event_type).alias("event_type"),
                               mdy_year(feed.date_column).alias("year"))
                     .where(F.col("year").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(states, "registry_id").select("state", "program", "event_type", "year", "source_id")


def facilities_with_events(frames: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Exact number of distinct permits with an event per state, program, type and year.

    The rows are spread by permit before they are counted, so that no task
    collects the permits of a large facility or state. All of the session's
    shuffle partitions are used: partitions merged to a size on disk hold
    many times that size in distinct permits.
    """
    keys = ["state", "program", "event_type", "year"]
    partitions = int(registry.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (registry_events(frames, registry).repartition(partitions, *keys, "source_id")
            .groupBy(*keys).agg(F.count_distinct("source_id").alias("facilities")))


def approx_permits_with_events(inspections: DataFrame, registry: DataFrame,
                               lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct permits with an inspection per state, program and year.

    Mergeable HyperLogLog sketches: one sketch per facility, program and year
    (built map-side, so a facility holding a third of all rows becomes a few
    sketches per task), joined to the facility's state, then unioned per
    group. No task ever holds a group's distinct ids and no de-duplication
    shuffle runs; repeated rows cannot change a sketch.
    """
    states = registry.select("registry_id", F.col("fac_state").alias("state"))
    sketches = (inspections.select("registry_id", "program", "source_id",
                                   mdy_year("activity_date").alias("year"))
                .where(F.col("year").isNotNull())
                .groupBy("registry_id", "program", "year")
                .agg(F.hll_sketch_agg("source_id", lg_config_k).alias("sketch")))
    return (sketches.join(states, "registry_id")
            .groupBy("state", "program", "year")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("permits")))


def penalty_quantiles(penalties: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact case count with approximate median and 90th percentile of amounts per program and year."""
    feed = FEEDS["enforcement"]
    rows = (penalties.select(*feed.columns).distinct()
            .where(F.col("fed_penalty_amt").isNotNull() | F.col("state_local_penalty_amt").isNotNull())
            .select("program", mdy_year(feed.date_column).alias("year"),
                    penalty_amount().alias("amount"))
            .where(F.col("year").isNotNull()))
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (rows.groupBy("program", "year")
            .agg(F.count("amount").alias("cases"), q.alias("_q"))
            .select("program", "year", "cases", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def attach_registry_id(events: DataFrame, links: DataFrame) -> DataFrame:
    """Map each distinct (source_id, program) of an event feed to a facility through the crosswalk.

    ``status`` is 'ok' for one distinct match, 'missing' for none and
    'ambiguous' for several; only 'ok' carries ``mapped_registry_id``.
    """
    ids = events.select("source_id", "program").distinct()
    matches = (links.select(F.col("pgm_id").alias("source_id"), "program", "registry_id").distinct()
               .groupBy("source_id", "program")
               .agg(F.count(F.lit(1)).alias("matches"), F.min("registry_id").alias("_only")))
    joined = ids.join(matches, ["source_id", "program"], "left")
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return joined.select(
        "source_id", "program", n.alias("matches"),
        F.when(n == 1, F.col("_only")).alias("mapped_registry_id"),
        F.when(n == 1, "ok").when(n == 0, "missing").otherwise("ambiguous").alias("status"))
